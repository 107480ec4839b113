-- Top-rated mart after landing new page records into bronze and upserting silver games.
WITH runs AS (
    SELECT run_id, max_records FROM load_runs WHERE dataset = 'games' AND finished_at IS NOT NULL
), p AS (
    SELECT g.run_id, g.page_no, g.body,
           g.status = 200 AND CASE WHEN json_valid(g.body) THEN json_type(g.body) = 'OBJECT' ELSE false END AS good
    FROM game_pages g JOIN runs USING (run_id)
), f AS (
    SELECT run_id, page_no, body, good,
           good AND CASE WHEN good THEN coalesce(json_type(body, '$.next'), 'NULL') = 'NULL' ELSE false END AS last,
           CASE WHEN good THEN json_extract(body, '$.results[*]') END AS lst
    FROM p
), ends AS (
    SELECT run_id, min(page_no) AS end_page FROM f WHERE last AND page_no >= 1 GROUP BY run_id
), ok AS (
    SELECT e.run_id, e.end_page FROM ends e
    WHERE (SELECT count(DISTINCT page_no) FROM f WHERE f.run_id = e.run_id AND f.good AND f.page_no BETWEEN 1 AND e.end_page) = e.end_page
), walked AS (
    SELECT f.run_id, f.page_no, coalesce(f.lst, []) AS lst,
           coalesce(sum(len(coalesce(f.lst, []))) OVER (PARTITION BY f.run_id ORDER BY f.page_no
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM f JOIN ok ON f.run_id = ok.run_id AND f.page_no BETWEEN 1 AND ok.end_page
), recs AS (
    SELECT run_id, page_no, before, unnest(range(1, len(lst) + 1)) AS pos, unnest(lst) AS rec FROM walked
), landed AS (
    SELECT r.run_id, r.page_no, r.pos,
           CASE WHEN json_type(r.rec, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(r.rec, '$.id') AS BIGINT) END AS game_id,
           CAST(r.rec AS VARCHAR) AS record
    FROM recs r JOIN runs USING (run_id)
    WHERE runs.max_records IS NULL OR r.before + r.pos <= runs.max_records
), ordered AS (
    SELECT l.*, lr.started_at, lr.finished_at FROM landed l JOIN load_runs lr USING (run_id)
    WHERE l.game_id IS NOT NULL AND l.game_id NOT IN (SELECT api_id FROM bronze_games WHERE api_id IS NOT NULL)
),
appended AS (SELECT (SELECT coalesce(max(id), 0) FROM bronze_games) + row_number() OVER (ORDER BY started_at, run_id, page_no, pos) AS id,
       game_id AS api_id, record AS raw_json, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS ingested_at
FROM ordered
),
bronze_ext AS (
    SELECT id, api_id, raw_json, ingested_at FROM bronze_games
    UNION ALL SELECT id, api_id, raw_json, ingested_at FROM appended
),
t AS (
    SELECT id AS bronze_id, raw_json,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM bronze_ext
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
), base AS (SELECT coalesce(max(id), 0) AS m FROM silver_games),
upserted AS (SELECT s.id, s.api_id,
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
)
SELECT api_id, name, rating, ratings_count, released, rank() OVER (ORDER BY rating DESC) AS rating_rank
FROM upserted
WHERE name IS NOT NULL AND name <> '' AND rating IS NOT NULL AND rating > 0
  AND ratings_count IS NOT NULL AND ratings_count > 100
