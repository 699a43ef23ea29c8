-- The four feed rollups stacked: three layer feeds cut at one month before the
-- run time (plan also without excluded versions), the address feed uncut.
WITH plan AS (
    SELECT 'plan' AS feed, properties['fod_id'] AS fid, properties['version'] AS vs,
        max("timestamp") AS "timestamp", count(DISTINCT properties['layer']) AS lyrcount
    FROM plan_uploads
    WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 MONTH
      AND properties['version'] NOT IN ('531', '631', '931')
    GROUP BY 1, 2, 3
),
funding AS (
    SELECT 'funding' AS feed, properties['fod_id'] AS fid, properties['version'] AS vs,
        max("timestamp") AS "timestamp", count(DISTINCT properties['layer']) AS lyrcount
    FROM funding_uploads
    WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 MONTH
    GROUP BY 1, 2, 3
),
proof AS (
    SELECT 'proof' AS feed, properties['fod_id'] AS fid, properties['version'] AS vs,
        max("timestamp") AS "timestamp", count(DISTINCT properties['layer']) AS lyrcount
    FROM proof_uploads
    WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 MONTH
    GROUP BY 1, 2, 3
),
address AS (
    SELECT 'address' AS feed, CAST(fod_id AS VARCHAR) AS fid, np_version AS vs,
        max(created_at) AS "timestamp", CAST(1 AS BIGINT) AS lyrcount
    FROM address_uploads
    GROUP BY fod_id, np_version
)
SELECT * FROM plan UNION ALL SELECT * FROM funding UNION ALL SELECT * FROM proof
UNION ALL SELECT * FROM address
