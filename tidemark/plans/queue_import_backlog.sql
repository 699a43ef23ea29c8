-- Queue rows per phase and import stage.
SELECT phase, count(*) AS "rows",
    count(*) FILTER (WHERE geonode IS NULL) AS waiting_geonode,
    count(*) FILTER (WHERE geonode IS NOT NULL AND server3_pruef_prod IS NULL) AS waiting_check,
    count(*) FILTER (WHERE server3_pruef_prod IS NOT NULL AND imported_at IS NULL) AS waiting_import,
    count(*) FILTER (WHERE imported_at IS NOT NULL) AS imported,
    count(*) FILTER (WHERE import_error IS NOT NULL AND import_error <> 'None') AS with_error
FROM upload_queue GROUP BY phase
