-- Open end date of each release: last day of its month in year 9999.
SELECT change_from, last_day(make_date(9999, month(strptime(change_from, '%Y%m')), 1)) AS open_end
FROM (SELECT DISTINCT change_from FROM release_cells)
