-- Day-first upload time of each dated plan upload.
SELECT upload_id, strftime("timestamp", '%d.%m.%Y, %H:%M:%S') AS uploaded
FROM plan_uploads WHERE "timestamp" IS NOT NULL
