-- Share of children with episodes who also appear among missing spells.
WITH kids AS (SELECT DISTINCT CHILD FROM cla_episodes),
flagged AS (
    SELECT CASE WHEN CHILD IN (SELECT CHILD FROM cla_missing WHERE CHILD IS NOT NULL) THEN 'Yes' ELSE 'No' END AS v FROM kids
), g AS (SELECT v, count(*) AS n FROM flagged GROUP BY v)
SELECT 'CYP with episodes who have been missing' AS measure, v AS value, n AS count,
       n * 100.0 / (SELECT sum(n) FROM g) AS percentage FROM g
