-- Gains and losses per state, release and flag since the previous release.
WITH kept AS ({{kept_cells}}), cal AS ({{release_calendar}}),
pairs AS (
    SELECT k.partitioned, k.change_from, o.n_gsm_out AS o_gsm_out, k.n_gsm_out AS k_gsm_out, o.n_lte AS o_lte, k.n_lte AS k_lte, o.n_umts AS o_umts, k.n_umts AS k_umts, o.n_nr AS o_nr, k.n_nr AS k_nr, o.n_nr_dss AS o_nr_dss, k.n_nr_dss AS k_nr_dss, o.n_nr_nsa_sa AS o_nr_nsa_sa, k.n_nr_nsa_sa AS k_nr_nsa_sa, o.n_nr_sa AS o_nr_sa, k.n_nr_sa AS k_nr_sa
    FROM kept k JOIN cal c USING (partitioned, change_from)
    JOIN kept o ON o.partitioned = k.partitioned AND o.id = k.id AND o.change_from = c.prev_release
),
flags AS (SELECT * FROM (VALUES ('gsm_out', 0), ('lte', 1), ('umts', 2), ('nr', 3), ('nr_dss', 4), ('nr_nsa_sa', 5), ('nr_sa', 6)) t(flag, pos)),
counts AS (
    SELECT p.partitioned, p.change_from, f.flag,
        count(*) FILTER (WHERE CASE f.pos WHEN 0 THEN o_gsm_out = 0 AND k_gsm_out = 1 WHEN 1 THEN o_lte = 0 AND k_lte = 1 WHEN 2 THEN o_umts = 0 AND k_umts = 1 WHEN 3 THEN o_nr = 0 AND k_nr = 1 WHEN 4 THEN o_nr_dss = 0 AND k_nr_dss = 1 WHEN 5 THEN o_nr_nsa_sa = 0 AND k_nr_nsa_sa = 1 WHEN 6 THEN o_nr_sa = 0 AND k_nr_sa = 1 END) AS gains,
        count(*) FILTER (WHERE CASE f.pos WHEN 0 THEN o_gsm_out = 1 AND k_gsm_out = 0 WHEN 1 THEN o_lte = 1 AND k_lte = 0 WHEN 2 THEN o_umts = 1 AND k_umts = 0 WHEN 3 THEN o_nr = 1 AND k_nr = 0 WHEN 4 THEN o_nr_dss = 1 AND k_nr_dss = 0 WHEN 5 THEN o_nr_nsa_sa = 1 AND k_nr_nsa_sa = 0 WHEN 6 THEN o_nr_sa = 1 AND k_nr_sa = 0 END) AS losses
    FROM pairs p CROSS JOIN flags f GROUP BY 1, 2, 3
)
SELECT c.partitioned, c.change_from AS release, c.prev_release, f.flag,
    coalesce(n.gains, 0) AS gains, coalesce(n.losses, 0) AS losses
FROM cal c CROSS JOIN flags f
LEFT JOIN counts n ON n.partitioned = c.partitioned AND n.change_from = c.change_from AND n.flag = f.flag
WHERE c.prev_release IS NOT NULL
