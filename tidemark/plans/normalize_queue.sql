-- The stored queue in upload-list shape, markers and defaults re-derived.
SELECT gid, fod_id, vs, antragsteller, regionalschluessel, eakte, foerdergegenstand, status, eingereicht,
    CASE WHEN contains(lower(vdsl), 'vdsl') OR contains(lower(vdsl), 'vectoring') THEN 'VDSL' END AS vdsl,
    CASE WHEN contains(lower(fttc), 'fttc') THEN 'FTTC' END AS fttc,
    CASE WHEN ftth IS NULL AND fod_id >= 1000000 THEN 'FTTH'
         WHEN ftth IS NULL AND fod_id < 1000000 THEN 'FTTH/B'
         WHEN contains(lower(ftth), 'ftth') THEN 'FTTH' END AS ftth,
    CASE WHEN contains(lower(fttb), 'fttb') THEN 'FTTB' END AS fttb,
    phase,
    CASE WHEN "call" IS NULL OR "call" = 'NULL' THEN '0.unbekannt' ELSE "call" END AS "call",
    coalesce(lyrcount, 1) AS lyrcount, coalesce(uploaded, 'unbekannt') AS uploaded
FROM upload_queue
