-- Queue defaults for unknown call, layer count and upload time.
SELECT gid, CASE WHEN "call" IS NULL OR "call" = 'NULL' THEN '0.unbekannt' ELSE "call" END AS "call",
    coalesce(lyrcount, 1) AS lyrcount, coalesce(uploaded, 'unbekannt') AS uploaded
FROM upload_queue
