-- Each state's two newest releases; rank 1 is the newest.
SELECT * FROM (
    SELECT partitioned, change_from,
        CAST(dense_rank() OVER (PARTITION BY partitioned ORDER BY change_from DESC) AS INTEGER) AS "rank"
    FROM (SELECT DISTINCT partitioned, change_from FROM release_cells)
) WHERE "rank" <= 2
