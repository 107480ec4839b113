-- Children looked after on each 31 March up to 2014, by age that day and placement.
WITH e AS (
    SELECT "index", CHILD, PLACE, CASE WHEN regexp_full_match(DECOM, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DECOM, '%d/%m/%Y') AS DATE) END AS start, CASE WHEN regexp_full_match(DEC, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DEC, '%d/%m/%Y') AS DATE) END AS stop FROM cla_episodes
), years AS (
    SELECT make_date(y, 3, 31) AS day FROM range(1800, 2015) t(y)
), latest AS (
    SELECT day, CHILD, PLACE, row_number() OVER (PARTITION BY day, CHILD ORDER BY start DESC, "index" DESC) AS rn
    FROM years JOIN e ON start <= day AND (stop IS NULL OR stop > day)
), born AS (
    SELECT CHILD, CASE WHEN regexp_full_match(DOB, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DOB, '%d/%m/%Y') AS DATE) END AS dob, row_number() OVER (PARTITION BY CHILD ORDER BY "index") AS rn FROM cla_header
), aged AS (
    SELECT day, PLACE, CASE WHEN dob <= day THEN date_sub('year', dob, day) ELSE -date_sub('year', day, dob) END AS age
    FROM latest l LEFT JOIN born b ON b.CHILD = l.CHILD AND b.rn = 1 WHERE l.rn = 1
)
SELECT CAST(year(day) AS INTEGER) AS year,
       CASE WHEN age IS NULL THEN 'f) Age error'
            WHEN age < 1 THEN 'a) Under 1 year'
            WHEN age < 5 THEN 'b) 1 to 4 years'
            WHEN age < 10 THEN 'c) 5 to 9 years'
            WHEN age < 16 THEN 'd) 10 to 16 years'
            ELSE 'e) 16 years and over' END AS age_band,
       PLACE AS place, count(*) AS children
FROM aged GROUP BY ALL
