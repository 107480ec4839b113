-- Each live listing's first and last run, and whether a later complete run lacked it.
WITH runs AS (
    SELECT run_id, started_at FROM load_runs WHERE dataset = 'animals' AND finished_at IS NOT NULL
), p AS (
    SELECT a.run_id, a.page_no, a.body,
           a.status = 200 AND CASE WHEN json_valid(a.body) THEN json_type(a.body) = 'OBJECT' ELSE false END AS good
    FROM animal_pages a JOIN runs USING (run_id)
), f AS (
    SELECT run_id, page_no, good,
           good AND CASE WHEN good THEN coalesce(json_type(body, '$.links.next'), 'NULL') = 'NULL' ELSE false END AS last,
           CASE WHEN good THEN json_extract(body, '$.data[*]') END AS lst
    FROM p
), gaps AS (
    SELECT r.run_id, min(x.page_no) AS first_gap FROM runs r,
        (SELECT run_id, page_no + 1 AS page_no FROM f WHERE good AND page_no >= 1
         UNION ALL SELECT run_id, 1 FROM runs) x
    WHERE x.run_id = r.run_id
      AND NOT EXISTS (SELECT 1 FROM f WHERE f.run_id = x.run_id AND f.page_no = x.page_no AND f.good)
    GROUP BY r.run_id
), ends AS (
    SELECT run_id, min(page_no) AS end_page FROM f WHERE last AND page_no >= 1 GROUP BY run_id
), bounds AS (
    SELECT r.run_id, g.first_gap, e.end_page,
           least(g.first_gap - 1, coalesce(e.end_page, g.first_gap - 1)) AS walk_end
    FROM runs r JOIN gaps g USING (run_id) LEFT JOIN ends e USING (run_id)
), walked AS (
    SELECT f.run_id, f.page_no, coalesce(f.lst, []) AS lst,
           coalesce(sum(len(coalesce(f.lst, []))) OVER (PARTITION BY f.run_id ORDER BY f.page_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM f JOIN bounds b ON f.run_id = b.run_id AND b.first_gap > 1 AND f.page_no BETWEEN 1 AND b.walk_end
), live AS (
    SELECT run_id, before, unnest(range(1, len(lst) + 1)) AS pos, unnest(lst) AS rec FROM walked
), seen AS (
    SELECT DISTINCT r.started_at, r.run_id, json_extract_string(rec, '$.id') AS id FROM live JOIN runs r USING (run_id)
    WHERE json_extract_string(rec, '$.id') IS NOT NULL
), complete AS (
    SELECT max((r.started_at, r.run_id)) AS last FROM bounds b JOIN runs r USING (run_id)
    JOIN f ON f.run_id = b.run_id AND f.page_no = b.end_page
    WHERE b.end_page < b.first_gap AND len(f.lst) > 0
)
SELECT id, min(started_at) AS first_seen, max(started_at) AS last_seen, count(*) AS runs,
       coalesce(max((started_at, run_id)) >= (SELECT last FROM complete), true) AS still_listed
FROM seen GROUP BY id
