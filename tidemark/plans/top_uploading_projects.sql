-- The 20 projects with the most layer uploads.
WITH u AS (
    SELECT properties['fod_id'] AS t, properties['version'] AS version FROM plan_uploads
    UNION ALL SELECT properties['fod_id'], properties['version'] FROM funding_uploads
    UNION ALL SELECT properties['fod_id'], properties['version'] FROM proof_uploads
),
p AS (
    SELECT CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS INTEGER) END AS fod_id,
        version FROM u
),
c AS (
    SELECT fod_id, count(*) AS uploads, count(DISTINCT version) AS versions
    FROM p WHERE fod_id IS NOT NULL GROUP BY fod_id
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY uploads DESC, fod_id) AS INTEGER) AS "rank", fod_id, uploads, versions
    FROM c
) WHERE "rank" <= 20
