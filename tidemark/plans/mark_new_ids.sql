-- Release 202404 ids absent from 202401, in states having both releases.
WITH kept AS ({{kept_cells}})
SELECT n.partitioned, n.id, n.change_from, '888888' AS change_to, false AS actual
FROM kept n
WHERE n.change_from = '202404'
  AND EXISTS (SELECT 1 FROM release_cells s WHERE s.partitioned = n.partitioned AND s.change_from = '202401')
  AND NOT EXISTS (SELECT 1 FROM kept o
                  WHERE o.partitioned = n.partitioned AND o.id = n.id AND o.change_from = '202401')
