-- Rollups with their project's current record, matched by id text.
SELECT r.feed, r.fid, r.vs, r."timestamp", r.lyrcount, l.fod_id IS NOT NULL AS matched,
    l.antragsteller, l.rs_antragsteller, l.eakte, l.foerdergegenstand, l.status, l.eingereicht,
    l.technology, l."call"
FROM ({{union_feeds}}) r
LEFT JOIN ({{latest_per_key}}) l ON r.fid = CAST(l.fod_id AS VARCHAR)
