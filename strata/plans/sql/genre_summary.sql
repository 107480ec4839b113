-- Labelled silver genres numbered by name in binary order, ties by api_id.
WITH t AS (
    SELECT id AS bronze_id, raw_json,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM bronze_genres
), accepted AS (
    SELECT bronze_id, CAST(json_extract(raw_json, '$.id') AS BIGINT) AS api_id,
           CASE WHEN json_type(raw_json, '$.name') IS NULL THEN '' ELSE json_extract_string(raw_json, '$.name') END AS name,
           json_extract_string(raw_json, '$.slug') AS slug
    FROM t
    WHERE is_obj AND json_type(raw_json, '$.id') IN ('BIGINT', 'UBIGINT')
      AND coalesce(json_type(raw_json, '$.name'), '') <> 'NULL'
), silver AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY api_id ORDER BY bronze_id) AS rn FROM accepted) WHERE rn = 1
)
SELECT api_id, name, slug, row_number() OVER (ORDER BY name COLLATE "C", api_id) AS genre_rank
FROM silver WHERE name IS NOT NULL AND name <> '' AND slug IS NOT NULL
