-- Upload-list rows whose id, version and upload time are each unseen in the queue.
SELECT s.* FROM ({{build_upload_list}}) s
WHERE coalesce(CAST(s.fod_id AS VARCHAR), 'None')
        NOT IN (SELECT coalesce(CAST(fod_id AS VARCHAR), 'None') FROM upload_queue)
  AND coalesce(s.vs, 'None') NOT IN (SELECT coalesce(vs, 'None') FROM upload_queue)
  AND coalesce(s.uploaded, 'None') NOT IN (SELECT coalesce(uploaded, 'None') FROM upload_queue)
