-- Final silver after upserting each ingested_at batch in ascending order (a batch without a time last).
WITH t AS (
    SELECT id AS bronze_id, ingested_at, raw_json,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM bronze_games
), accepted AS (
    SELECT bronze_id, ingested_at, CAST(json_extract(raw_json, '$.id') AS BIGINT) AS api_id,
           CASE WHEN json_type(raw_json, '$.name') IS NULL THEN '' ELSE json_extract_string(raw_json, '$.name') END AS name,
           TRY_CAST(json_extract_string(raw_json, '$.rating') AS DOUBLE) AS rating,
           TRY_CAST(json_extract_string(raw_json, '$.ratings_count') AS INTEGER) AS ratings_count,
           json_extract_string(raw_json, '$.released') AS rel
    FROM t
    WHERE is_obj AND json_type(raw_json, '$.id') IN ('BIGINT', 'UBIGINT')
      AND coalesce(json_type(raw_json, '$.name'), '') <> 'NULL'
), per_batch AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY api_id, ingested_at ORDER BY bronze_id) AS rn FROM accepted
    ) WHERE rn = 1
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY api_id ORDER BY ingested_at DESC NULLS FIRST) AS rl FROM per_batch
    ) WHERE rl = 1
), earliest AS (
    SELECT api_id, ingested_at AS first_batch, bronze_id AS first_bronze_id FROM (
        SELECT *, row_number() OVER (PARTITION BY api_id ORDER BY ingested_at ASC NULLS LAST, bronze_id) AS rf FROM per_batch
    ) WHERE rf = 1
), upd AS (
    SELECT l.api_id, l.name, l.rating, l.ratings_count,
           CASE WHEN regexp_full_match(l.rel, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(l.rel, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(l.rel, '\d{8}') THEN CAST(try_strptime(l.rel, '%Y%m%d') AS DATE) END AS released,
           l.ingested_at AS updated_at, e.first_batch, e.first_bronze_id
    FROM latest l JOIN earliest e USING (api_id)
)
SELECT s.id, s.api_id,
       CASE WHEN u.api_id IS NULL THEN s.name ELSE u.name END AS name,
       CASE WHEN u.api_id IS NULL THEN s.rating ELSE u.rating END AS rating,
       CASE WHEN u.api_id IS NULL THEN s.ratings_count ELSE u.ratings_count END AS ratings_count,
       CASE WHEN u.api_id IS NULL THEN s.released ELSE u.released END AS released,
       CASE WHEN u.api_id IS NULL THEN s.updated_at ELSE u.updated_at END AS updated_at
FROM silver_games s LEFT JOIN upd u ON s.api_id = u.api_id
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM silver_games)
         + row_number() OVER (ORDER BY u.first_batch ASC NULLS LAST, u.first_bronze_id) AS id,
       u.api_id, u.name, u.rating, u.ratings_count, u.released, u.updated_at
FROM upd u WHERE u.api_id NOT IN (SELECT api_id FROM silver_games WHERE api_id IS NOT NULL)
