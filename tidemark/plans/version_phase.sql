-- Funding phase of every distinct version text of the four feeds.
WITH v AS (
    SELECT properties['version'] AS version FROM plan_uploads
    UNION SELECT properties['version'] FROM funding_uploads
    UNION SELECT properties['version'] FROM proof_uploads
    UNION SELECT np_version FROM address_uploads
)
SELECT version,
    CASE substr(version, 2, 1)
        WHEN '0' THEN '1 Antragstellung' WHEN '1' THEN '2 Planung'
        WHEN '2' THEN '3 Zwischennachweis' WHEN '3' THEN '4 Verwendungsnachweis'
        ELSE CASE WHEN length(version) = 1 THEN '1 Antragstellung' END
    END AS phase
FROM v WHERE version IS NOT NULL
