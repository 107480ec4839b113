-- Silver genres: first accepted landing per JSON id, surrogate ids in bronze order.
WITH t AS (
    SELECT id AS bronze_id, raw_json,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM bronze_genres
), typed AS (
    SELECT bronze_id, raw_json,
           CASE WHEN is_obj THEN json_type(raw_json, '$.id') END AS id_type,
           CASE WHEN is_obj THEN json_type(raw_json, '$.name') END AS name_type,
           is_obj
    FROM t
), accepted AS (
    SELECT bronze_id, CAST(json_extract(raw_json, '$.id') AS BIGINT) AS api_id,
           CASE WHEN name_type IS NULL THEN '' ELSE json_extract_string(raw_json, '$.name') END AS name,
           json_extract_string(raw_json, '$.slug') AS slug,
           row_number() OVER (PARTITION BY CAST(json_extract(raw_json, '$.id') AS BIGINT) ORDER BY bronze_id) AS rn
    FROM typed
    WHERE is_obj AND id_type IN ('BIGINT', 'UBIGINT') AND coalesce(name_type, '') <> 'NULL'
)
SELECT row_number() OVER (ORDER BY bronze_id) AS id, api_id, name, slug FROM accepted WHERE rn = 1
