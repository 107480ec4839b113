-- Row counts of the top-rated mart and the labelled genre and platform summaries.
WITH dims AS (
    SELECT 'genres' AS kind, id AS bronze_id, raw_json FROM bronze_genres
    UNION ALL
    SELECT 'platforms', id, raw_json FROM bronze_platforms
), t AS (
    SELECT kind, bronze_id, raw_json,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM dims
), accepted AS (
    SELECT kind, bronze_id, CAST(json_extract(raw_json, '$.id') AS BIGINT) AS api_id,
           CASE WHEN json_type(raw_json, '$.name') IS NULL THEN '' ELSE json_extract_string(raw_json, '$.name') END AS name,
           json_extract_string(raw_json, '$.slug') AS slug
    FROM t
    WHERE is_obj AND json_type(raw_json, '$.id') IN ('BIGINT', 'UBIGINT')
      AND coalesce(json_type(raw_json, '$.name'), '') <> 'NULL'
), silver AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kind, api_id ORDER BY bronze_id) AS rn FROM accepted) WHERE rn = 1
)
SELECT
    (SELECT count(*) FROM silver_games
      WHERE name IS NOT NULL AND name <> '' AND rating IS NOT NULL AND rating > 0
        AND ratings_count IS NOT NULL AND ratings_count > 100) AS games,
    (SELECT count(*) FROM silver WHERE kind = 'genres' AND name IS NOT NULL AND name <> '' AND slug IS NOT NULL) AS genres,
    (SELECT count(*) FROM silver WHERE kind = 'platforms' AND name IS NOT NULL AND name <> '' AND slug IS NOT NULL) AS platforms
