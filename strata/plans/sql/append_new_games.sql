-- Landed records with game ids not yet in bronze, all runs as one batch, ids continuing.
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
)
SELECT (SELECT coalesce(max(id), 0) FROM bronze_games) + row_number() OVER (ORDER BY started_at, run_id, page_no, pos) AS id,
       game_id AS api_id, record AS raw_json, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS ingested_at
FROM ordered
