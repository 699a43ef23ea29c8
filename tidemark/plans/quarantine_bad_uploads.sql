-- Layer uploads failing a check, with the first failing check.
WITH u AS (
    SELECT 'plan' AS feed, upload_id, properties['fod_id'] AS f, properties['version'] AS v, "timestamp" AS ts
    FROM plan_uploads
    UNION ALL SELECT 'funding', upload_id, properties['fod_id'], properties['version'], "timestamp"
    FROM funding_uploads
    UNION ALL SELECT 'proof', upload_id, properties['fod_id'], properties['version'], "timestamp"
    FROM proof_uploads
),
r AS (
    SELECT feed, upload_id,
        CASE WHEN f IS NULL THEN 'missing fod_id'
             WHEN NOT regexp_full_match(trim(f), '[+-]?[0-9]+') OR TRY_CAST(trim(f) AS INTEGER) IS NULL
                  THEN 'bad fod_id'
             WHEN v IS NULL THEN 'missing version'
             WHEN ts IS NULL THEN 'missing time' END AS reason
    FROM u
)
SELECT * FROM r WHERE reason IS NOT NULL
