-- Each cell's life across its state's releases.
WITH h AS ({{historize}}), cal AS ({{release_calendar}})
SELECT h.partitioned, h.id, min(h.change_from) AS first_release, max(h.change_from) AS last_release,
    CAST(count(*) AS INTEGER) AS releases,
    CAST(max(c.release_no) - min(c.release_no) + 1 - count(*) AS INTEGER) AS gaps,
    CAST(count(*) FILTER (WHERE h.change_to = '999999'
        OR (h.change_to = h.change_from AND c.prev_release IS NOT NULL)) AS INTEGER) AS changes,
    bool_or(c.release_no = c.releases) AS still_present
FROM h JOIN cal c USING (partitioned, change_from)
GROUP BY 1, 2
