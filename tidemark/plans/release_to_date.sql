-- First day of each release and the day before it.
SELECT change_from, CAST(strptime(change_from, '%Y%m') AS DATE) AS first_day,
    CAST(strptime(change_from, '%Y%m') AS DATE) - 1 AS day_before
FROM (SELECT DISTINCT change_from FROM release_cells)
