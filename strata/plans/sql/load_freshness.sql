-- Per dataset: last load, its source, age in hours at 2026-07-01 and fresh/stale/missing.
WITH page1 AS (
    SELECT run_id, bool_or(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS good
    FROM animal_pages WHERE page_no = 1 AND run_id IS NOT NULL GROUP BY run_id
), per_run AS (
    SELECT r.dataset, r.finished_at,
           CASE WHEN r.dataset <> 'animals' THEN true ELSE coalesce(p.good, false) END AS is_live
    FROM load_runs r LEFT JOIN page1 p USING (run_id)
), last AS (SELECT dataset, max(finished_at) AS last_loaded FROM per_run GROUP BY dataset),
src AS (
    SELECT l.dataset, bool_or(p.is_live) AS live FROM last l JOIN per_run p
      ON p.dataset = l.dataset AND p.finished_at = l.last_loaded GROUP BY l.dataset
)
SELECT l.dataset, l.last_loaded,
       CASE WHEN l.last_loaded IS NULL THEN NULL WHEN s.live THEN 'live' ELSE 'mock' END AS source,
       epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00' - l.last_loaded) / 3600.0 AS age_hours,
       CASE WHEN l.last_loaded IS NULL THEN 'missing'
            WHEN epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00' - l.last_loaded) / 3600.0 > 24 THEN 'stale' ELSE 'fresh' END AS state
FROM last l LEFT JOIN src s USING (dataset)
