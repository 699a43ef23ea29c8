-- Uploads and distinct projects per feed and day.
WITH r AS (
    SELECT 'plan' AS feed, "timestamp" AS ts, properties['fod_id'] AS project FROM plan_uploads
    UNION ALL SELECT 'funding', "timestamp", properties['fod_id'] FROM funding_uploads
    UNION ALL SELECT 'proof', "timestamp", properties['fod_id'] FROM proof_uploads
    UNION ALL SELECT 'address', created_at, CAST(fod_id AS VARCHAR) FROM address_uploads
)
SELECT feed, CAST(ts AS DATE) AS day, count(*) AS uploads, count(DISTINCT project) AS projects
FROM r WHERE ts IS NOT NULL GROUP BY 1, 2
