-- Places of current cells per tile of three sizes, and how many of them have each flag.
WITH located AS (
    SELECT k.*,
        CAST(floor(list_min(list_transform(regexp_extract_all(g.geom, '([0-9.-]+) ([0-9.-]+)', 1), lambda v: CAST(v AS DOUBLE)))) AS BIGINT) AS x,
        CAST(floor(list_min(list_transform(regexp_extract_all(g.geom, '([0-9.-]+) ([0-9.-]+)', 2), lambda v: CAST(v AS DOUBLE)))) AS BIGINT) AS y
    FROM ({{kept_cells}}) k
    LEFT JOIN (SELECT DISTINCT partitioned, change_from, id, geom FROM release_cells WHERE geom LIKE 'POLYGON%') g
    USING (partitioned, change_from, id)
),
latest AS (SELECT partitioned, max(change_from) AS change_from FROM release_cells GROUP BY ALL),
newest_place AS (
    SELECT partitioned, id, arg_max(x, change_from) AS x, arg_max(y, change_from) AS y
    FROM located WHERE x IS NOT NULL GROUP BY ALL
),
places AS (
    SELECT p.x, p.y, max(n_gsm_out = 1) AS gsm_out, max(n_lte = 1) AS lte, max(n_umts = 1) AS umts, max(n_nr = 1) AS nr,
        max(n_nr_dss = 1) AS nr_dss, max(n_nr_nsa_sa = 1) AS nr_nsa_sa, max(n_nr_sa = 1) AS nr_sa
    FROM located l SEMI JOIN latest USING (partitioned, change_from)
    JOIN newest_place p USING (partitioned, id) GROUP BY ALL
)
SELECT size, CAST(floor(x / size) AS BIGINT) AS tile_x, CAST(floor(y / size) AS BIGINT) AS tile_y, count(*) AS cells,
    count(*) FILTER (gsm_out) AS gsm_out_cells, count(*) FILTER (lte) AS lte_cells, count(*) FILTER (umts) AS umts_cells,
    count(*) FILTER (nr) AS nr_cells, count(*) FILTER (nr_dss) AS nr_dss_cells,
    count(*) FILTER (nr_nsa_sa) AS nr_nsa_sa_cells, count(*) FILTER (nr_sa) AS nr_sa_cells
FROM places, (SELECT unnest([1000, 10000, 100000]) AS size) GROUP BY ALL
