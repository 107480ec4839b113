-- Distinct (game, platform) pairs over every bronze row with an integer JSON id.
WITH t AS (
    SELECT raw_json,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM bronze_games
), g AS (
    SELECT CAST(json_extract(raw_json, '$.id') AS BIGINT) AS game_api_id,
           json_extract(raw_json, '$.platforms[*]') AS plats
    FROM t WHERE is_obj AND json_type(raw_json, '$.id') IN ('BIGINT', 'UBIGINT')
      AND json_type(raw_json, '$.platforms') = 'ARRAY'
), e AS (SELECT game_api_id, unnest(plats) AS p FROM g)
SELECT DISTINCT game_api_id, CAST(json_extract(p, '$.platform.id') AS BIGINT) AS platform_api_id
FROM e WHERE json_type(p, '$.platform.id') IN ('BIGINT', 'UBIGINT')
