-- Unbroken periods of equal coverage per cell: a period begins where the cell
-- has no row in the state's previous release, or one with other flags.
WITH k AS (
    SELECT k.*, c.release_no, c.releases AS in_state, c.next_release
    FROM ({{kept_cells}}) k JOIN ({{release_calendar}}) c USING (partitioned, change_from)
),
marked AS (
    SELECT n.*, CAST(o.id IS NULL AS INTEGER) AS begins
    FROM k n LEFT JOIN k o
        ON o.partitioned = n.partitioned AND o.id = n.id AND o.release_no = n.release_no - 1
        AND (o.n_gsm_out, o.n_lte, o.n_umts, o.n_nr, o.n_nr_dss, o.n_nr_nsa_sa, o.n_nr_sa)
          = (n.n_gsm_out, n.n_lte, n.n_umts, n.n_nr, n.n_nr_dss, n.n_nr_nsa_sa, n.n_nr_sa)
),
spells AS (
    SELECT *, sum(begins) OVER (PARTITION BY partitioned, id ORDER BY change_from) AS spell FROM marked
)
SELECT partitioned, id, min(change_from) AS change_from, max(change_from) AS last_release, count(*) AS releases,
    min(n_gsm_out) AS gsm_out, min(n_lte) AS lte, min(n_umts) AS umts, min(n_nr) AS nr, min(n_nr_dss) AS nr_dss,
    min(n_nr_nsa_sa) AS nr_nsa_sa, min(n_nr_sa) AS nr_sa,
    CAST(strptime(min(change_from), '%Y%m') AS DATE) AS valid_from,
    CASE WHEN max(release_no) = max(in_state)
         THEN last_day(make_date(9999, month(strptime(max(change_from), '%Y%m')), 1))
         ELSE CAST(strptime(arg_max(next_release, change_from), '%Y%m') AS DATE) - 1 END AS valid_to,
    max(release_no) = max(in_state) AS actual
FROM spells GROUP BY partitioned, id, spell
