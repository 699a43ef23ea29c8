-- Address feed rollup: latest time per project and version, one layer.
SELECT CAST(fod_id AS VARCHAR) AS fid, np_version AS vs, max(created_at) AS "timestamp",
    CAST(1 AS BIGINT) AS lyrcount
FROM address_uploads
GROUP BY fod_id, np_version
