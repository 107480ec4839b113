-- Games per silver platform through the bridge, ranked by count descending.
WITH t AS (
    SELECT id AS bronze_id, raw_json,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM bronze_platforms
), accepted AS (
    SELECT bronze_id, CAST(json_extract(raw_json, '$.id') AS BIGINT) AS api_id,
           CASE WHEN json_type(raw_json, '$.name') IS NULL THEN '' ELSE json_extract_string(raw_json, '$.name') END AS name,
           json_extract_string(raw_json, '$.slug') AS slug
    FROM t
    WHERE is_obj AND json_type(raw_json, '$.id') IN ('BIGINT', 'UBIGINT')
      AND coalesce(json_type(raw_json, '$.name'), '') <> 'NULL'
), platforms AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY api_id ORDER BY bronze_id) AS rn FROM accepted) WHERE rn = 1
), g AS (
    SELECT raw_json,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM bronze_games
), games AS (
    SELECT CAST(json_extract(raw_json, '$.id') AS BIGINT) AS game_api_id, json_extract(raw_json, '$.platforms[*]') AS plats
    FROM g WHERE is_obj AND json_type(raw_json, '$.id') IN ('BIGINT', 'UBIGINT')
      AND json_type(raw_json, '$.platforms') = 'ARRAY'
), e AS (SELECT game_api_id, unnest(plats) AS p FROM games),
bridge AS (
    SELECT DISTINCT game_api_id, CAST(json_extract(p, '$.platform.id') AS BIGINT) AS platform_api_id
    FROM e WHERE json_type(p, '$.platform.id') IN ('BIGINT', 'UBIGINT')
), counted AS (
    SELECT pl.api_id, pl.name, pl.slug, count(b.game_api_id) AS game_count
    FROM platforms pl LEFT JOIN bridge b ON b.platform_api_id = pl.api_id
    GROUP BY pl.api_id, pl.name, pl.slug
)
SELECT api_id, name, slug, game_count, rank() OVER (ORDER BY game_count DESC) AS popularity_rank FROM counted
