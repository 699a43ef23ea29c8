-- Queue rows whose project version no feed has.
WITH texts AS (
    SELECT properties['fod_id'] AS t, properties['version'] AS vs FROM plan_uploads
    UNION SELECT properties['fod_id'], properties['version'] FROM funding_uploads
    UNION SELECT properties['fod_id'], properties['version'] FROM proof_uploads
),
existing AS (
    SELECT CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS INTEGER) END AS fod_id, vs
    FROM texts
    UNION SELECT fod_id, np_version FROM address_uploads
),
marked AS (
    SELECT q.*, q.fod_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM existing e WHERE e.fod_id = q.fod_id AND e.vs IS NOT DISTINCT FROM q.vs) AS removed
    FROM upload_queue q
)
SELECT gid, fod_id, vs, CASE WHEN removed THEN 'unbekannt' ELSE uploaded END AS uploaded, removed FROM marked
