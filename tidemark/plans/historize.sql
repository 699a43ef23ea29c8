-- History of release_cells: change code, current flag and validity per kept row.
WITH dedup AS (
    SELECT DISTINCT * FROM release_cells WHERE id IS NOT NULL
),
per_key AS (
    SELECT partitioned, change_from, id, count(*) AS n FROM dedup GROUP BY ALL
),
kept AS (
    SELECT d.* FROM dedup d JOIN per_key k USING (partitioned, change_from, id) WHERE k.n = 1
),
norm AS (
    SELECT *,
        coalesce(CAST(round_even(gsm_out, 0) AS INT), 0) AS n1,
        coalesce(CAST(round_even(lte, 0) AS INT), 0) AS n2,
        coalesce(CAST(round_even(umts, 0) AS INT), 0) AS n3,
        coalesce(CAST(round_even(nr, 0) AS INT), 0) AS n4,
        coalesce(CAST(round_even(nr_dss, 0) AS INT), 0) AS n5,
        coalesce(CAST(round_even(nr_nsa_sa, 0) AS INT), 0) AS n6,
        coalesce(CAST(round_even(nr_sa, 0) AS INT), 0) AS n7
    FROM kept
),
cal AS (
    SELECT partitioned, change_from,
        lag(change_from) OVER (PARTITION BY partitioned ORDER BY change_from) AS prev_release,
        lead(change_from) OVER (PARTITION BY partitioned ORDER BY change_from) AS next_release
    FROM (SELECT DISTINCT partitioned, change_from FROM release_cells)
),
coded AS (
    SELECT k.*, c.prev_release, c.next_release,
        CASE
            WHEN c.prev_release IS NULL THEN k.change_from
            WHEN o.id IS NULL THEN '888888'
            WHEN k.n1 = o.n1 AND k.n2 = o.n2 AND k.n3 = o.n3 AND k.n4 = o.n4
                 AND k.n5 = o.n5 AND k.n6 = o.n6 AND k.n7 = o.n7 THEN c.prev_release
            WHEN c.next_release IS NULL THEN '999999'
            ELSE k.change_from
        END AS change_to
    FROM norm k
    JOIN cal c USING (partitioned, change_from)
    LEFT JOIN norm o
        ON o.partitioned = k.partitioned AND o.id = k.id AND o.change_from = c.prev_release
)
SELECT partitioned, change_from, id, gsm_out, lte, umts, nr, nr_dss, nr_nsa_sa, nr_sa,
    change_to,
    next_release IS NULL AS actual,
    CAST(strptime(change_from, '%Y%m') AS DATE) AS valid_from,
    CASE WHEN next_release IS NULL
         THEN last_day(make_date(9999, month(strptime(change_from, '%Y%m')), 1))
         ELSE CAST(strptime(next_release, '%Y%m') AS DATE) - 1
    END AS valid_to
FROM coded
