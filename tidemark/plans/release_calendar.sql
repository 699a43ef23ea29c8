-- Each state's releases in label order with their neighbours.
SELECT partitioned, change_from, "rows",
    lag(change_from) OVER w AS prev_release,
    lead(change_from) OVER w AS next_release,
    row_number() OVER w AS release_no,
    count(*) OVER (PARTITION BY partitioned) AS releases
FROM (SELECT partitioned, change_from, count(*) AS "rows" FROM release_cells GROUP BY ALL)
WINDOW w AS (PARTITION BY partitioned ORDER BY change_from)
