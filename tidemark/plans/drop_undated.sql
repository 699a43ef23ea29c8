-- Rollups with an upload time.
SELECT * FROM ({{union_feeds}}) WHERE "timestamp" IS NOT NULL
