-- Release 202404 ids also in 202401: changed or unchanged.
WITH kept AS ({{kept_cells}})
SELECT n.partitioned, n.id, n.change_from,
    CASE WHEN n.n_gsm_out = o.n_gsm_out AND n.n_lte = o.n_lte AND n.n_umts = o.n_umts AND n.n_nr = o.n_nr AND n.n_nr_dss = o.n_nr_dss AND n.n_nr_nsa_sa = o.n_nr_nsa_sa AND n.n_nr_sa = o.n_nr_sa THEN '202401' ELSE '202404' END AS change_to,
    false AS actual
FROM kept n JOIN kept o ON o.partitioned = n.partitioned AND o.id = n.id
WHERE n.change_from = '202404' AND o.change_from = '202401'
