-- Present date texts that are not real day/month/year dates, per table and date column.
SELECT 'cla_header' AS table_name, 'DOB' AS column_name,
       count(*) FILTER (WHERE NOT regexp_full_match(coalesce(DOB, ''), '\s*') AND CASE WHEN regexp_full_match(DOB, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DOB, '%d/%m/%Y') AS DATE) END IS NULL) AS bad_values FROM cla_header
UNION ALL SELECT 'cla_header', 'MC_DOB', count(*) FILTER (WHERE NOT regexp_full_match(coalesce(MC_DOB, ''), '\s*') AND CASE WHEN regexp_full_match(MC_DOB, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(MC_DOB, '%d/%m/%Y') AS DATE) END IS NULL) FROM cla_header
UNION ALL SELECT 'cla_episodes', 'DECOM', count(*) FILTER (WHERE NOT regexp_full_match(coalesce(DECOM, ''), '\s*') AND CASE WHEN regexp_full_match(DECOM, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DECOM, '%d/%m/%Y') AS DATE) END IS NULL) FROM cla_episodes
UNION ALL SELECT 'cla_episodes', 'DEC', count(*) FILTER (WHERE NOT regexp_full_match(coalesce(DEC, ''), '\s*') AND CASE WHEN regexp_full_match(DEC, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DEC, '%d/%m/%Y') AS DATE) END IS NULL) FROM cla_episodes
UNION ALL SELECT 'cla_missing', 'MIS_START', count(*) FILTER (WHERE NOT regexp_full_match(coalesce(MIS_START, ''), '\s*') AND CASE WHEN regexp_full_match(MIS_START, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(MIS_START, '%d/%m/%Y') AS DATE) END IS NULL) FROM cla_missing
UNION ALL SELECT 'cla_missing', 'MIS_END', count(*) FILTER (WHERE NOT regexp_full_match(coalesce(MIS_END, ''), '\s*') AND CASE WHEN regexp_full_match(MIS_END, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(MIS_END, '%d/%m/%Y') AS DATE) END IS NULL) FROM cla_missing
