-- Column and row counts of the care-return tables.
SELECT 'cla_header' AS table_name, 7 AS columns, (SELECT count(*) FROM cla_header) AS rows
UNION ALL SELECT 'cla_episodes', 12, (SELECT count(*) FROM cla_episodes)
UNION ALL SELECT 'cla_missing', 5, (SELECT count(*) FROM cla_missing)
