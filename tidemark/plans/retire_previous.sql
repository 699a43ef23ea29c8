-- Release 202401 retired: the history of releases up to 202401, then in every
-- state with a later release no row is current and 999999 becomes 202401.
WITH release_cells AS (SELECT * FROM release_cells WHERE change_from <= '202401'),
h AS ({{historize}}),
later AS (SELECT DISTINCT partitioned FROM main.release_cells WHERE change_from > '202401')
SELECT h.partitioned, h.id, h.change_from,
    CASE WHEN l.partitioned IS NOT NULL AND h.change_to = '999999' THEN '202401' ELSE h.change_to END AS change_to,
    CASE WHEN l.partitioned IS NOT NULL THEN false ELSE h.actual END AS actual
FROM h LEFT JOIN later l USING (partitioned)
WHERE h.change_from = '202401'
