-- Children per number of episode rows.
WITH per AS (SELECT CHILD, count(*) AS n FROM cla_episodes GROUP BY CHILD)
SELECT 'Number of Epsiodes' AS event_type, CAST(n AS INTEGER) AS events, count(*) AS children FROM per GROUP BY n
