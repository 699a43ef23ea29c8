-- History with the current flag left by repeated monthly runs.
WITH h AS ({{historize}}), cal AS ({{release_calendar}})
SELECT h.partitioned, h.change_from, h.id, h.change_to,
    c.next_release IS NULL OR (c.prev_release IS NOT NULL AND h.change_to = c.prev_release) AS actual,
    h.valid_from, h.valid_to
FROM h JOIN cal c USING (partitioned, change_from)
