-- Distinct project id texts of the layer feeds as integers, with validity.
WITH t AS (
    SELECT DISTINCT properties['fod_id'] AS fod_id_text FROM plan_uploads
    UNION SELECT properties['fod_id'] FROM funding_uploads
    UNION SELECT properties['fod_id'] FROM proof_uploads
),
p AS (
    SELECT fod_id_text,
        CASE WHEN regexp_full_match(trim(fod_id_text), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(fod_id_text) AS INTEGER) END AS fod_id
    FROM t WHERE fod_id_text IS NOT NULL
)
SELECT fod_id_text, fod_id, fod_id IS NOT NULL AS valid FROM p
