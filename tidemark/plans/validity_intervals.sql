-- Validity period of each state's releases.
SELECT partitioned, change_from, CAST(strptime(change_from, '%Y%m') AS DATE) AS valid_from,
    CASE WHEN next_release IS NULL
         THEN last_day(make_date(9999, month(strptime(change_from, '%Y%m')), 1))
         ELSE CAST(strptime(next_release, '%Y%m') AS DATE) - 1 END AS valid_to
FROM ({{release_calendar}})
