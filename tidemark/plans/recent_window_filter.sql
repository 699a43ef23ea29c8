-- Plan uploads of the last calendar month before the run time.
SELECT * FROM plan_uploads
WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 MONTH
