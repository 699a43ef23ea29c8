-- Every loaded state and release with its row count.
SELECT partitioned, change_from, count(*) AS "rows" FROM release_cells GROUP BY ALL
