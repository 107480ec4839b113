-- Missing spells without the index column, with strict day/month/year dates parsed.
SELECT CHILD, MISSING, MIS_START, MIS_END,
       CASE WHEN regexp_full_match(MIS_START, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(MIS_START, '%d/%m/%Y') AS DATE) END AS MIS_START_dt,
       CASE WHEN regexp_full_match(MIS_END, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(MIS_END, '%d/%m/%Y') AS DATE) END AS MIS_END_dt
FROM cla_missing
