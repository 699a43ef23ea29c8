-- Kept cells per state and release, and how many have each technology.
SELECT partitioned, change_from, count(*) AS cells,
    count(*) FILTER (WHERE n_gsm_out = 1) AS gsm_out_cells,
    count(*) FILTER (WHERE n_lte = 1) AS lte_cells,
    count(*) FILTER (WHERE n_umts = 1) AS umts_cells,
    count(*) FILTER (WHERE n_nr = 1) AS nr_cells,
    count(*) FILTER (WHERE n_nr_dss = 1) AS nr_dss_cells,
    count(*) FILTER (WHERE n_nr_nsa_sa = 1) AS nr_nsa_sa_cells,
    count(*) FILTER (WHERE n_nr_sa = 1) AS nr_sa_cells,
    count(*) FILTER (WHERE n_lte = 1) / count(*) AS lte_share
FROM ({{kept_cells}}) GROUP BY 1, 2
