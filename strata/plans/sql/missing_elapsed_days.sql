-- Signed calendar days of each missing spell.
SELECT "index", CHILD, CAST(date_diff('day', CASE WHEN regexp_full_match(MIS_START, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(MIS_START, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(MIS_END, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(MIS_END, '%d/%m/%Y') AS DATE) END) AS INTEGER) AS days FROM cla_missing
