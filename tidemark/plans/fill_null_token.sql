-- Upload list with missing text written as 'None'.
SELECT fod_id, coalesce(vs, 'None') AS vs, coalesce(antragsteller, 'None') AS antragsteller,
    coalesce(regionalschluessel, 'None') AS regionalschluessel, coalesce(eakte, 'None') AS eakte,
    coalesce(foerdergegenstand, 'None') AS foerdergegenstand, coalesce(status, 'None') AS status,
    coalesce(eingereicht, 'None') AS eingereicht, coalesce(vdsl, 'None') AS vdsl,
    coalesce(fttc, 'None') AS fttc, coalesce(ftth, 'None') AS ftth, coalesce(fttb, 'None') AS fttb,
    coalesce(phase, 'None') AS phase, coalesce("call", 'None') AS "call", lyrcount,
    coalesce(uploaded, 'None') AS uploaded
FROM ({{build_upload_list}})
