-- Silver games rebuilt from bronze alone: first accepted row per JSON id, ids in bronze order.
WITH t AS (
    SELECT id AS bronze_id, raw_json,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM bronze_games
), typed AS (
    SELECT bronze_id, raw_json,
           CASE WHEN is_obj THEN json_type(raw_json, '$.id') END AS id_type,
           CASE WHEN is_obj THEN json_type(raw_json, '$.name') END AS name_type,
           is_obj
    FROM t
), accepted AS (
    SELECT bronze_id,
           CAST(json_extract(raw_json, '$.id') AS BIGINT) AS api_id,
           CASE WHEN name_type IS NULL THEN '' ELSE json_extract_string(raw_json, '$.name') END AS name,
           TRY_CAST(json_extract_string(raw_json, '$.rating') AS DOUBLE) AS rating,
           TRY_CAST(json_extract_string(raw_json, '$.ratings_count') AS INTEGER) AS ratings_count,
           json_extract_string(raw_json, '$.released') AS rel
    FROM typed
    WHERE is_obj AND id_type IN ('BIGINT', 'UBIGINT') AND coalesce(name_type, '') <> 'NULL'
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY api_id ORDER BY bronze_id) AS rn FROM accepted
)
SELECT row_number() OVER (ORDER BY bronze_id) AS id, api_id, name, rating, ratings_count,
       CASE WHEN regexp_full_match(rel, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(rel, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(rel, '\d{8}') THEN CAST(try_strptime(rel, '%Y%m%d') AS DATE) END AS released,
       TIMESTAMP '2026-07-01 00:00:00' AS updated_at
FROM kept WHERE rn = 1
