-- Ids in two consecutive releases of a state whose flags differ.
WITH kept AS ({{kept_cells}}), cal AS ({{release_calendar}})
SELECT k.partitioned, k.id, c.prev_release, k.change_from AS release,
    o.n_gsm_out AS old_gsm_out, k.n_gsm_out AS new_gsm_out,
    o.n_lte AS old_lte, k.n_lte AS new_lte,
    o.n_umts AS old_umts, k.n_umts AS new_umts,
    o.n_nr AS old_nr, k.n_nr AS new_nr,
    o.n_nr_dss AS old_nr_dss, k.n_nr_dss AS new_nr_dss,
    o.n_nr_nsa_sa AS old_nr_nsa_sa, k.n_nr_nsa_sa AS new_nr_nsa_sa,
    o.n_nr_sa AS old_nr_sa, k.n_nr_sa AS new_nr_sa,
    CAST(CAST(k.n_gsm_out <> o.n_gsm_out AS INTEGER) + CAST(k.n_lte <> o.n_lte AS INTEGER) + CAST(k.n_umts <> o.n_umts AS INTEGER) + CAST(k.n_nr <> o.n_nr AS INTEGER) + CAST(k.n_nr_dss <> o.n_nr_dss AS INTEGER) + CAST(k.n_nr_nsa_sa <> o.n_nr_nsa_sa AS INTEGER) + CAST(k.n_nr_sa <> o.n_nr_sa AS INTEGER) AS INTEGER) AS changed_columns
FROM kept k
JOIN cal c USING (partitioned, change_from)
JOIN kept o ON o.partitioned = k.partitioned AND o.id = k.id AND o.change_from = c.prev_release
WHERE k.n_gsm_out <> o.n_gsm_out OR k.n_lte <> o.n_lte OR k.n_umts <> o.n_umts OR k.n_nr <> o.n_nr OR k.n_nr_dss <> o.n_nr_dss OR k.n_nr_nsa_sa <> o.n_nr_nsa_sa OR k.n_nr_sa <> o.n_nr_sa
