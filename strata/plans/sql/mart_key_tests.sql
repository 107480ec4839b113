-- Unique and not-null tests on the top-rated mart's api_id; failing values only.
WITH mart AS (
    SELECT api_id FROM silver_games
    WHERE name IS NOT NULL AND name <> '' AND rating IS NOT NULL AND rating > 0
      AND ratings_count IS NOT NULL AND ratings_count > 100
)
SELECT 'unique' AS test, api_id AS value, count(*) AS occurrences FROM mart
WHERE api_id IS NOT NULL GROUP BY api_id HAVING count(*) > 1
UNION ALL
SELECT 'not_null', NULL, count(*) FROM mart WHERE api_id IS NULL HAVING count(*) > 0
