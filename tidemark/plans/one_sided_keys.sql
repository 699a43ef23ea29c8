-- Ids added to or removed from each release against the previous one.
WITH present AS (SELECT DISTINCT partitioned, change_from, id FROM release_cells WHERE id IS NOT NULL),
cal AS ({{release_calendar}})
SELECT r.partitioned, r.change_from AS release, c.prev_release, r.id, 'added' AS side
FROM present r JOIN cal c USING (partitioned, change_from)
WHERE c.prev_release IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM present p WHERE p.partitioned = r.partitioned AND p.id = r.id AND p.change_from = c.prev_release)
UNION ALL
SELECT p.partitioned, c.next_release, p.change_from, p.id, 'removed'
FROM present p JOIN cal c USING (partitioned, change_from)
WHERE c.next_release IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM present r WHERE r.partitioned = p.partitioned AND r.id = p.id AND r.change_from = c.next_release)
