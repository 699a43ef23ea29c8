-- History rows per state, release and status.
WITH h AS ({{historize}}), cal AS ({{release_calendar}})
SELECT h.partitioned, h.change_from,
    CASE WHEN change_to = '888888' THEN 'new'
         WHEN change_to = '999999' THEN 'changed'
         WHEN change_to = h.change_from AND c.prev_release IS NULL THEN 'first'
         WHEN change_to = h.change_from THEN 'changed'
         WHEN change_to = c.prev_release THEN 'unchanged' END AS status,
    count(*) AS "rows"
FROM h JOIN cal c USING (partitioned, change_from)
GROUP BY 1, 2, 3
