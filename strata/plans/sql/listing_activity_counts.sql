-- Cats per non-null activity level.
WITH runs AS (
    SELECT run_id FROM load_runs WHERE dataset = 'animals' AND finished_at IS NOT NULL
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
), mp AS (
    SELECT page_no, page_id, coalesce(json_extract(body, '$.data[*]'), []) AS lst FROM animal_pages
    WHERE source = 'mock' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), mw AS (
    SELECT page_no, lst, coalesce(sum(len(lst)) OVER (ORDER BY page_no, page_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM mp
), mock AS (
    SELECT before, unnest(range(1, len(lst) + 1)) AS pos, unnest(lst) AS rec FROM mw
), recs AS (
SELECT run_id, before + pos AS seq, 'live' AS source, CAST(rec AS VARCHAR) AS record FROM live
UNION ALL
SELECT b.run_id, m.before + m.pos, 'mock', CAST(m.rec AS VARCHAR) FROM bounds b, mock m WHERE b.first_gap = 1
), flat AS (
    SELECT recs.run_id, lr.started_at, recs.seq,
           json_extract_string(record, '$.id') AS id,
           json_extract_string(record, '$.attributes.name') AS attributes_name,
           json_extract_string(record, '$.attributes.ageString') AS attributes_agestring,
           json_extract_string(record, '$.attributes.ageGroup') AS attributes_agegroup,
           json_extract_string(record, '$.attributes.sex') AS attributes_sex,
           json_extract_string(record, '$.attributes.breedPrimary') AS attributes_breedprimary,
           json_extract_string(record, '$.attributes.breedString') AS attributes_breedstring,
           json_extract_string(record, '$.attributes.coatLength') AS attributes_coatlength,
           json_extract_string(record, '$.attributes.sizeGroup') AS attributes_sizegroup,
           json_extract_string(record, '$.attributes.indoorOutdoor') AS attributes_indooroutdoor,
           json_extract_string(record, '$.attributes.activityLevel') AS attributes_activitylevel,
           json_extract_string(record, '$.attributes.newPeopleReaction') AS attributes_newpeoplereaction,
           json_extract_string(record, '$.attributes.pictureThumbnailUrl') AS attributes_picturethumbnailurl,
           TRY_CAST(json_extract_string(record, '$.attributes.pictureCount') AS BIGINT) AS attributes_picturecount,
           TRY_CAST(json_extract_string(record, '$.attributes.isAdoptionPending') AS BOOLEAN) AS attributes_isadoptionpending,
           TRY_CAST(json_extract_string(record, '$.attributes.isSpecialNeeds') AS BOOLEAN) AS attributes_isspecialneeds,
           TRY_CAST(json_extract_string(record, '$.attributes.isCatsOk') AS BOOLEAN) AS attributes_iscatsok,
           TRY_CAST(json_extract_string(record, '$.attributes.isDogsOk') AS BOOLEAN) AS attributes_isdogsok,
           TRY_CAST(json_extract_string(record, '$.attributes.isKidsOk') AS BOOLEAN) AS attributes_iskidsok,
           TRY_CAST(json_extract_string(record, '$.attributes.isHouseTrained') AS BOOLEAN) AS attributes_ishousetrained,
           json_extract_string(record, '$.attributes.updatedDate') AS attributes_updateddate
    FROM recs JOIN load_runs lr USING (run_id)
), gold AS (
    SELECT * EXCLUDE (run_id, started_at, seq, rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY started_at DESC, run_id DESC, seq ASC) AS rk FROM flat
    ) WHERE rk = 1
)
SELECT attributes_activitylevel AS activity_level, count(*) AS cats FROM gold
WHERE attributes_activitylevel IS NOT NULL GROUP BY 1
