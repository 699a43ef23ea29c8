-- Cells that differ between a state's consecutive releases, with the geometry to draw.
WITH k AS (
    SELECT k.*, g.geom FROM ({{kept_cells}}) k
    JOIN (SELECT DISTINCT partitioned, change_from, id, geom FROM release_cells) g USING (partitioned, change_from, id)
),
pairs AS (SELECT * FROM ({{release_calendar}}) WHERE prev_release IS NOT NULL),
newer AS (SELECT k.*, p.prev_release FROM k JOIN pairs p USING (partitioned, change_from)),
older AS (
    SELECT k.*, p.change_from AS release FROM k
    JOIN pairs p ON p.partitioned = k.partitioned AND p.prev_release = k.change_from
)
SELECT coalesce(n.partitioned, o.partitioned) AS partitioned, coalesce(n.change_from, o.release) AS release,
    coalesce(n.prev_release, o.change_from) AS prev_release, coalesce(n.id, o.id) AS id,
    CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    coalesce(n.geom, o.geom) AS geom,
    o.n_gsm_out AS old_gsm_out, n.n_gsm_out AS new_gsm_out,
    o.n_lte AS old_lte, n.n_lte AS new_lte,
    o.n_umts AS old_umts, n.n_umts AS new_umts,
    o.n_nr AS old_nr, n.n_nr AS new_nr,
    o.n_nr_dss AS old_nr_dss, n.n_nr_dss AS new_nr_dss,
    o.n_nr_nsa_sa AS old_nr_nsa_sa, n.n_nr_nsa_sa AS new_nr_nsa_sa,
    o.n_nr_sa AS old_nr_sa, n.n_nr_sa AS new_nr_sa
FROM newer n FULL JOIN older o
    ON o.partitioned = n.partitioned AND o.release = n.change_from AND o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
    OR (o.n_gsm_out, o.n_lte, o.n_umts, o.n_nr, o.n_nr_dss, o.n_nr_nsa_sa, o.n_nr_sa) <> (n.n_gsm_out, n.n_lte, n.n_umts, n.n_nr, n.n_nr_dss, n.n_nr_nsa_sa, n.n_nr_sa)
