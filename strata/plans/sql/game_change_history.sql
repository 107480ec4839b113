-- Each game's versions: runs of landings, by time and bronze id, whose values are equal.
WITH t AS (
    SELECT id AS bronze_id, raw_json, ingested_at,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM bronze_games
), typed AS (
    SELECT bronze_id, raw_json, ingested_at,
           CASE WHEN is_obj THEN json_type(raw_json, '$.id') END AS id_type,
           CASE WHEN is_obj THEN json_type(raw_json, '$.name') END AS name_type,
           is_obj
    FROM t
), accepted AS (
    SELECT bronze_id, ingested_at,
           CAST(json_extract(raw_json, '$.id') AS BIGINT) AS api_id,
           CASE WHEN name_type IS NULL THEN '' ELSE json_extract_string(raw_json, '$.name') END AS name,
           TRY_CAST(json_extract_string(raw_json, '$.rating') AS DOUBLE) AS rating,
           TRY_CAST(json_extract_string(raw_json, '$.ratings_count') AS INTEGER) AS ratings_count,
           json_extract_string(raw_json, '$.released') AS rel
    FROM typed
    WHERE ingested_at IS NOT NULL AND is_obj AND id_type IN ('BIGINT', 'UBIGINT') AND coalesce(name_type, '') <> 'NULL'
), dated AS (
    SELECT * EXCLUDE (rel),
           CASE WHEN regexp_full_match(rel, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(rel, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(rel, '\d{8}') THEN CAST(try_strptime(rel, '%Y%m%d') AS DATE) END AS released
    FROM accepted
), marked AS (
    SELECT *, CASE WHEN row_number() OVER w = 1
                     OR (name, rating, ratings_count, released) IS DISTINCT FROM
                        (lag(name) OVER w, lag(rating) OVER w, lag(ratings_count) OVER w, lag(released) OVER w)
                   THEN 1 ELSE 0 END AS starts
    FROM dated WINDOW w AS (PARTITION BY api_id ORDER BY ingested_at, bronze_id)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY api_id ORDER BY ingested_at, bronze_id) AS version FROM marked
), versions AS (
    SELECT api_id, version, any_value(name) AS name, any_value(rating) AS rating, any_value(ratings_count) AS ratings_count,
           any_value(released) AS released, min(ingested_at) AS valid_from, count(*) AS landings
    FROM numbered GROUP BY api_id, version
)
SELECT api_id, version, name, rating, ratings_count, released, valid_from,
       lead(valid_from) OVER (PARTITION BY api_id ORDER BY version) AS valid_to, landings
FROM versions
