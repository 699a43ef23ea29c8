-- Per project: first and last upload, versions, latest version and phase.
WITH r AS (
    SELECT properties['fod_id'] AS t, properties['version'] AS version, "timestamp" AS ts FROM plan_uploads
    UNION ALL SELECT properties['fod_id'], properties['version'], "timestamp" FROM funding_uploads
    UNION ALL SELECT properties['fod_id'], properties['version'], "timestamp" FROM proof_uploads
),
p AS (
    SELECT CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS INTEGER) END AS fod_id,
        version, ts FROM r
    UNION ALL SELECT fod_id, np_version, created_at FROM address_uploads
),
k AS (SELECT * FROM p WHERE fod_id IS NOT NULL AND version IS NOT NULL AND ts IS NOT NULL),
agg AS (
    SELECT fod_id, min(ts) AS first_upload, max(ts) AS last_upload, count(DISTINCT version) AS versions,
        arg_max(version, (ts, version)) AS latest_version
    FROM k GROUP BY fod_id
)
SELECT *, CASE substr(latest_version, 2, 1)
        WHEN '0' THEN '1 Antragstellung' WHEN '1' THEN '2 Planung'
        WHEN '2' THEN '3 Zwischennachweis' WHEN '3' THEN '4 Verwendungsnachweis'
        ELSE CASE WHEN length(latest_version) = 1 THEN '1 Antragstellung' END
    END AS latest_phase
FROM agg
