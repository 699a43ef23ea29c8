-- Queue rows with the project details of the current records.
WITH details AS (
    SELECT l.fod_id, {'antragsteller': l.antragsteller, 'regionalschluessel': l.rs_antragsteller, 'eakte': l.eakte,
        'foerdergegenstand': l.foerdergegenstand, 'status': l.status, 'eingereicht': l.eingereicht,
        'vdsl': t.vdsl, 'fttc': t.fttc, 'ftth': t.ftth, 'fttb': t.fttb,
        'call': CASE WHEN l."call" IS NULL OR l."call" = 'NULL' THEN '0.unbekannt' ELSE l."call" END} AS new
    FROM ({{latest_per_key}}) l JOIN ({{technology_flags}}) t USING (fid)
),
queue AS (
    SELECT gid, fod_id, {'antragsteller': antragsteller, 'regionalschluessel': regionalschluessel, 'eakte': eakte,
        'foerdergegenstand': foerdergegenstand, 'status': status, 'eingereicht': eingereicht, 'vdsl': vdsl,
        'fttc': fttc, 'ftth': ftth, 'fttb': fttb, 'call': "call"} AS old
    FROM upload_queue
),
refreshed AS (
    SELECT gid, q.fod_id, CASE WHEN d.fod_id IS NULL THEN old ELSE new END AS row,
        d.fod_id IS NOT NULL AND old IS DISTINCT FROM new AS changed
    FROM queue q LEFT JOIN details d ON q.fod_id = d.fod_id
)
SELECT gid, fod_id, row.antragsteller, row.regionalschluessel, row.eakte, row.foerdergegenstand, row.status,
    row.eingereicht, row.vdsl, row.fttc, row.ftth, row.fttb, row."call", changed
FROM refreshed
