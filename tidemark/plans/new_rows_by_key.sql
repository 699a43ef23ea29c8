-- Upload-list rows whose (fod_id, vs, uploaded) the queue lacks; NULL equals NULL.
SELECT s.* FROM ({{build_upload_list}}) s
WHERE NOT EXISTS (
    SELECT 1 FROM upload_queue q
    WHERE CAST(q.fod_id AS VARCHAR) IS NOT DISTINCT FROM CAST(s.fod_id AS VARCHAR)
      AND q.vs IS NOT DISTINCT FROM s.vs
      AND q.uploaded IS NOT DISTINCT FROM s.uploaded
)
