-- Project id, version and layer of each layer upload.
SELECT 'plan' AS feed, upload_id, properties['fod_id'] AS fod_id, properties['version'] AS version,
    properties['layer'] AS layer, "timestamp" FROM plan_uploads
UNION ALL
SELECT 'funding', upload_id, properties['fod_id'], properties['version'], properties['layer'], "timestamp"
FROM funding_uploads
UNION ALL
SELECT 'proof', upload_id, properties['fod_id'], properties['version'], properties['layer'], "timestamp"
FROM proof_uploads
