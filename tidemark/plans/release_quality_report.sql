-- Per state and release: rows, NULL ids, repeats, conflicts, off values, late loads.
WITH d AS (
    SELECT *, count(*) AS n FROM release_cells GROUP BY ALL
),
per_id AS (
    SELECT partitioned, change_from, id, count(*) AS variants, sum(n) AS r,
        sum(CASE WHEN (gsm_out IS NOT NULL AND gsm_out NOT IN (0, 1)) OR (lte IS NOT NULL AND lte NOT IN (0, 1)) OR (umts IS NOT NULL AND umts NOT IN (0, 1)) OR (nr IS NOT NULL AND nr NOT IN (0, 1)) OR (nr_dss IS NOT NULL AND nr_dss NOT IN (0, 1)) OR (nr_nsa_sa IS NOT NULL AND nr_nsa_sa NOT IN (0, 1)) OR (nr_sa IS NOT NULL AND nr_sa NOT IN (0, 1)) THEN n ELSE 0 END) AS off_rows,
        min(loaded_at) AS loaded
    FROM d GROUP BY partitioned, change_from, id
),
per_release AS (
    SELECT partitioned, change_from, sum(r) AS "rows",
        coalesce(sum(r) FILTER (WHERE id IS NULL), 0) AS null_ids,
        sum(r - variants) AS exact_repeats,
        count(*) FILTER (WHERE id IS NOT NULL AND variants >= 2) AS conflicting_ids,
        sum(off_rows) AS off_values,
        min(loaded) AS first_load
    FROM per_id GROUP BY 1, 2
)
SELECT partitioned, change_from, CAST("rows" AS BIGINT) AS "rows", CAST(null_ids AS BIGINT) AS null_ids,
    CAST(exact_repeats AS BIGINT) AS exact_repeats, conflicting_ids, CAST(off_values AS BIGINT) AS off_values,
    coalesce(min(first_load) OVER (PARTITION BY partitioned ORDER BY change_from
                                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < first_load, false)
        AS loaded_late
FROM per_release
