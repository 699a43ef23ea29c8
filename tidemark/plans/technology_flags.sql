-- Technology markers of each project record.
SELECT fid, fod_id, technology,
    CASE WHEN contains(lower(technology), 'vdsl') OR contains(lower(technology), 'vectoring')
         THEN 'VDSL' END AS vdsl,
    CASE WHEN contains(lower(technology), 'fttc') THEN 'FTTC' END AS fttc,
    CASE WHEN technology IS NULL AND fod_id >= 1000000 THEN 'FTTH'
         WHEN technology IS NULL AND fod_id < 1000000 THEN 'FTTH/B'
         WHEN contains(lower(technology), 'ftth') THEN 'FTTH' END AS ftth,
    CASE WHEN contains(lower(technology), 'fttb') THEN 'FTTB' END AS fttb
FROM project_snapshots
