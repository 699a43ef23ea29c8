-- State watermark rows in state-number order with their ordinal.
SELECT CAST(row_number() OVER (ORDER BY kennung) AS INTEGER) AS ordinal, kennung, bundesland, data_format,
    last_upload
FROM state_marks
