-- The episode in force when each missing spell started: the latest start, then the greatest index.
WITH m AS (
    SELECT "index", CHILD, CASE WHEN regexp_full_match(MIS_START, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(MIS_START, '%d/%m/%Y') AS DATE) END AS MIS_START_dt FROM cla_missing
), e AS (
    SELECT "index" AS episode_index, CHILD, PLACE, CASE WHEN regexp_full_match(DECOM, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DECOM, '%d/%m/%Y') AS DATE) END AS start, CASE WHEN regexp_full_match(DEC, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DEC, '%d/%m/%Y') AS DATE) END AS stop FROM cla_episodes
), found AS (
    SELECT m."index", e.episode_index, e.PLACE,
           row_number() OVER (PARTITION BY m."index" ORDER BY e.start DESC, e.episode_index DESC) AS rn
    FROM m JOIN e ON e.CHILD = m.CHILD AND e.start <= m.MIS_START_dt AND (e.stop IS NULL OR e.stop > m.MIS_START_dt)
)
SELECT m."index", m.CHILD, m.MIS_START_dt, f.episode_index, f.PLACE
FROM m LEFT JOIN found f ON f."index" = m."index" AND f.rn = 1
