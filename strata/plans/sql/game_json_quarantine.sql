-- Bronze game rows the silver load rejects, with the first failing check.
WITH t AS (
    SELECT id, api_id, raw_json,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM bronze_games
), typed AS (
    SELECT id, api_id, is_obj,
           CASE WHEN is_obj THEN json_type(raw_json, '$.id') END AS id_type,
           CASE WHEN is_obj THEN json_type(raw_json, '$.name') END AS name_type
    FROM t
)
SELECT id, api_id,
       CASE WHEN NOT is_obj THEN 'malformed_json'
            WHEN id_type IS NULL OR id_type = 'NULL' THEN 'missing_id'
            WHEN id_type NOT IN ('BIGINT', 'UBIGINT') THEN 'non_integer_id'
            WHEN name_type = 'NULL' THEN 'null_name' END AS reason
FROM typed
WHERE NOT is_obj OR id_type IS NULL OR id_type NOT IN ('BIGINT', 'UBIGINT') OR name_type = 'NULL'
