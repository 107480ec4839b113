-- Not-null and unique violations among the typed game rows, one row per bronze row.
WITH t AS (
    SELECT raw_json, CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM bronze_games
), typed AS (
    SELECT CASE WHEN is_obj AND json_type(raw_json, '$.id') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(raw_json, '$.id') AS BIGINT) END AS api_id,
           CASE WHEN NOT is_obj THEN NULL
                WHEN json_type(raw_json, '$.name') IS NULL THEN ''
                ELSE json_extract_string(raw_json, '$.name') END AS name
    FROM t
)
SELECT 'not_null' AS check_name, 'api_id' AS column_name, count(*) FILTER (WHERE api_id IS NULL) AS violations FROM typed
UNION ALL
SELECT 'not_null', 'name', count(*) FILTER (WHERE name IS NULL) FROM typed
UNION ALL
SELECT 'unique', 'api_id', (SELECT count(*) FROM (SELECT api_id FROM typed WHERE api_id IS NOT NULL GROUP BY api_id HAVING count(*) > 1))
