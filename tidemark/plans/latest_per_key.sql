-- Current project record: highest fid per project, a NULL fid first.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fod_id ORDER BY fid DESC NULLS FIRST) AS rn
    FROM project_snapshots
) WHERE rn = 1
