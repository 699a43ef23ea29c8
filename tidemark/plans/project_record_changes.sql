-- Single values that differ between a project's consecutive records.
WITH tall AS (
    UNPIVOT (SELECT fid, fod_id, coalesce('+' || COLUMNS(* EXCLUDE (fid, fod_id)), '-') FROM project_snapshots)
    ON COLUMNS(* EXCLUDE (fid, fod_id)) INTO NAME column_name VALUE marked
),
pairs AS (
    SELECT *, lag(fid) OVER w AS prev_fid, lag(marked) OVER w AS old_marked FROM tall
    WINDOW w AS (PARTITION BY fod_id, column_name ORDER BY fid)
)
-- A present text is marked by a plus sign, so that a missing one is a value too.
SELECT fod_id, fid, prev_fid, column_name,
    CASE WHEN old_marked <> '-' THEN substr(old_marked, 2) END AS old_value,
    CASE WHEN marked <> '-' THEN substr(marked, 2) END AS new_value
FROM pairs WHERE prev_fid IS NOT NULL AND old_marked <> marked
