-- Delivered cells that the history keeps: exact repeats once; NULL ids and ids
-- with two different rows in one state and release left out. n_* are the
-- flags rounded half to even with NULL as 0.
WITH dedup AS (SELECT DISTINCT * FROM release_cells WHERE id IS NOT NULL),
per_key AS (SELECT partitioned, change_from, id, count(*) AS n FROM dedup GROUP BY ALL)
SELECT d.partitioned, d.change_from, d.id, d.gsm_out, d.lte, d.umts, d.nr, d.nr_dss, d.nr_nsa_sa, d.nr_sa,
    coalesce(CAST(round_even(d.gsm_out, 0) AS INTEGER), 0) AS n_gsm_out,
    coalesce(CAST(round_even(d.lte, 0) AS INTEGER), 0) AS n_lte,
    coalesce(CAST(round_even(d.umts, 0) AS INTEGER), 0) AS n_umts,
    coalesce(CAST(round_even(d.nr, 0) AS INTEGER), 0) AS n_nr,
    coalesce(CAST(round_even(d.nr_dss, 0) AS INTEGER), 0) AS n_nr_dss,
    coalesce(CAST(round_even(d.nr_nsa_sa, 0) AS INTEGER), 0) AS n_nr_nsa_sa,
    coalesce(CAST(round_even(d.nr_sa, 0) AS INTEGER), 0) AS n_nr_sa
FROM dedup d JOIN per_key k USING (partitioned, change_from, id) WHERE k.n = 1
