-- History of every state against the release calendar of probe state 3.
WITH kept AS ({{kept_cells}}),
cal AS (
    SELECT change_from, lag(change_from) OVER (ORDER BY change_from) AS prev_release,
        lead(change_from) OVER (ORDER BY change_from) AS next_release
    FROM (SELECT DISTINCT change_from FROM release_cells WHERE partitioned = 3)
)
SELECT k.partitioned, k.change_from, k.id,
    CASE WHEN c.change_from IS NULL THEN NULL
         WHEN c.prev_release IS NULL THEN k.change_from
         WHEN o.id IS NULL THEN '888888'
         WHEN k.n_gsm_out = o.n_gsm_out AND k.n_lte = o.n_lte AND k.n_umts = o.n_umts AND k.n_nr = o.n_nr AND k.n_nr_dss = o.n_nr_dss AND k.n_nr_nsa_sa = o.n_nr_nsa_sa AND k.n_nr_sa = o.n_nr_sa THEN c.prev_release
         WHEN c.next_release IS NULL THEN '999999'
         ELSE k.change_from END AS change_to,
    coalesce(c.change_from IS NOT NULL AND c.next_release IS NULL, false) AS actual,
    CASE WHEN c.change_from IS NOT NULL THEN CAST(strptime(k.change_from, '%Y%m') AS DATE) END AS valid_from,
    CASE WHEN c.change_from IS NULL THEN NULL
         WHEN c.next_release IS NULL THEN last_day(make_date(9999, month(strptime(k.change_from, '%Y%m')), 1))
         ELSE CAST(strptime(c.next_release, '%Y%m') AS DATE) - 1 END AS valid_to
FROM kept k
LEFT JOIN cal c ON c.change_from = k.change_from
LEFT JOIN kept o ON o.partitioned = k.partitioned AND o.id = k.id AND o.change_from = c.prev_release
