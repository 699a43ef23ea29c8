-- Queue keys held by two or more rows.
SELECT fod_id, vs, uploaded, count(*) AS "rows", min(gid) AS first_gid, max(gid) AS last_gid
FROM upload_queue GROUP BY fod_id, vs, uploaded HAVING count(*) >= 2
