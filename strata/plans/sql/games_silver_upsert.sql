-- Silver games after upserting the first accepted bronze row per JSON id.
WITH t AS (
    SELECT id AS bronze_id, raw_json,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM bronze_games
), typed AS (
    SELECT bronze_id, raw_json, is_obj,
           CASE WHEN is_obj THEN json_type(raw_json, '$.id') END AS id_type,
           CASE WHEN is_obj THEN json_type(raw_json, '$.name') END AS name_type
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
    SELECT bronze_id, api_id, name, rating, ratings_count,
           CASE WHEN regexp_full_match(rel, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(rel, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(rel, '\d{8}') THEN CAST(try_strptime(rel, '%Y%m%d') AS DATE) END AS released
    FROM (SELECT *, row_number() OVER (PARTITION BY api_id ORDER BY bronze_id) AS rn FROM accepted)
    WHERE rn = 1
), base AS (SELECT coalesce(max(id), 0) AS m FROM silver_games)
SELECT s.id, s.api_id,
       CASE WHEN k.api_id IS NULL THEN s.name ELSE k.name END AS name,
       CASE WHEN k.api_id IS NULL THEN s.rating ELSE k.rating END AS rating,
       CASE WHEN k.api_id IS NULL THEN s.ratings_count ELSE k.ratings_count END AS ratings_count,
       CASE WHEN k.api_id IS NULL THEN s.released ELSE k.released END AS released,
       CASE WHEN k.api_id IS NULL THEN s.updated_at ELSE TIMESTAMPTZ '2026-07-01 00:00:00+00' END AS updated_at
FROM silver_games s LEFT JOIN kept k ON s.api_id = k.api_id
UNION ALL
SELECT (SELECT m FROM base) + row_number() OVER (ORDER BY k.bronze_id) AS id, k.api_id, k.name, k.rating,
       k.ratings_count, k.released, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS updated_at
FROM kept k WHERE k.api_id NOT IN (SELECT api_id FROM silver_games WHERE api_id IS NOT NULL)
