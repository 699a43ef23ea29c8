-- Coverage of all states at each release label, every state with its newest
-- release up to that label.
WITH own AS (SELECT DISTINCT partitioned, change_from FROM release_cells),
labels AS (SELECT DISTINCT change_from AS label FROM own),
used AS (
    SELECT label, partitioned, max(change_from) AS change_from
    FROM labels JOIN own ON change_from <= label GROUP BY ALL
),
figures AS (
    SELECT partitioned, change_from, count(*) AS cells, sum(CAST(n_gsm_out = 1 AS INTEGER)) AS gsm_out,
        sum(CAST(n_lte = 1 AS INTEGER)) AS lte, sum(CAST(n_umts = 1 AS INTEGER)) AS umts,
        sum(CAST(n_nr = 1 AS INTEGER)) AS nr, sum(CAST(n_nr_dss = 1 AS INTEGER)) AS nr_dss,
        sum(CAST(n_nr_nsa_sa = 1 AS INTEGER)) AS nr_nsa_sa, sum(CAST(n_nr_sa = 1 AS INTEGER)) AS nr_sa
    FROM ({{kept_cells}}) GROUP BY ALL
),
total AS (
    SELECT label, count(*) AS states, count(*) FILTER (WHERE u.change_from < label) AS carried,
        coalesce(sum(cells), 0) AS cells, coalesce(sum(gsm_out), 0) AS gsm_out, coalesce(sum(lte), 0) AS lte,
        coalesce(sum(umts), 0) AS umts, coalesce(sum(nr), 0) AS nr, coalesce(sum(nr_dss), 0) AS nr_dss,
        coalesce(sum(nr_nsa_sa), 0) AS nr_nsa_sa, coalesce(sum(nr_sa), 0) AS nr_sa
    FROM used u LEFT JOIN figures f USING (partitioned, change_from) GROUP BY label
)
SELECT label AS change_from, states, carried, CAST(cells AS BIGINT) AS cells,
    CAST(gsm_out AS BIGINT) AS gsm_out_cells, CAST(lte AS BIGINT) AS lte_cells, CAST(umts AS BIGINT) AS umts_cells,
    CAST(nr AS BIGINT) AS nr_cells, CAST(nr_dss AS BIGINT) AS nr_dss_cells,
    CAST(nr_nsa_sa AS BIGINT) AS nr_nsa_sa_cells, CAST(nr_sa AS BIGINT) AS nr_sa_cells,
    lte / nullif(cells, 0) AS lte_share, nr / nullif(cells, 0) AS nr_share
FROM total
