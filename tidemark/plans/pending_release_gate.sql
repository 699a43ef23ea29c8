-- The newest release if the probe state 3 has rows for it.
SELECT m AS release FROM (SELECT max(change_from) AS m FROM release_cells)
WHERE EXISTS (SELECT 1 FROM release_cells WHERE partitioned = 3 AND change_from = m)
