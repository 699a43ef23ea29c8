-- The 16-column upload list: dated rollups with the current project record.
WITH enriched AS (
    SELECT r.*, l.antragsteller, l.rs_antragsteller, l.eakte, l.foerdergegenstand, l.status,
        l.eingereicht, l.technology, l."call"
    FROM ({{union_feeds}}) r
    LEFT JOIN ({{latest_per_key}}) l ON r.fid = CAST(l.fod_id AS VARCHAR)
    WHERE r."timestamp" IS NOT NULL
),
good AS (
    SELECT *, TRY_CAST(trim(fid) AS INTEGER) AS pid FROM enriched
    WHERE fid IS NULL
       OR (regexp_full_match(trim(fid), '[+-]?[0-9]+') AND TRY_CAST(trim(fid) AS INTEGER) IS NOT NULL)
)
SELECT pid AS fod_id, vs, antragsteller, rs_antragsteller AS regionalschluessel, eakte,
    foerdergegenstand, status, eingereicht,
    CASE WHEN contains(lower(technology), 'vdsl') OR contains(lower(technology), 'vectoring')
         THEN 'VDSL' END AS vdsl,
    CASE WHEN contains(lower(technology), 'fttc') THEN 'FTTC' END AS fttc,
    CASE WHEN technology IS NULL AND pid >= 1000000 THEN 'FTTH'
         WHEN technology IS NULL AND pid < 1000000 THEN 'FTTH/B'
         WHEN contains(lower(technology), 'ftth') THEN 'FTTH' END AS ftth,
    CASE WHEN contains(lower(technology), 'fttb') THEN 'FTTB' END AS fttb,
    CASE substr(vs, 2, 1)
        WHEN '0' THEN '1 Antragstellung' WHEN '1' THEN '2 Planung'
        WHEN '2' THEN '3 Zwischennachweis' WHEN '3' THEN '4 Verwendungsnachweis'
        ELSE CASE WHEN length(vs) = 1 THEN '1 Antragstellung' END
    END AS phase,
    CASE WHEN "call" IS NULL OR "call" = 'NULL' THEN '0.unbekannt' ELSE "call" END AS "call",
    CAST(coalesce(lyrcount, 1) AS INTEGER) AS lyrcount,
    strftime("timestamp", '%d.%m.%Y, %H:%M:%S') AS uploaded
FROM good
