-- Signed Monday-to-Friday days of each missing spell (start counted, end not; reversed spells negative).
WITH d AS (
    SELECT "index", CHILD, CASE WHEN regexp_full_match(MIS_START, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(MIS_START, '%d/%m/%Y') AS DATE) END AS s, CASE WHEN regexp_full_match(MIS_END, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(MIS_END, '%d/%m/%Y') AS DATE) END AS e FROM cla_missing
), w AS (
    SELECT *, (SELECT count(*) FROM range(s, e, INTERVAL 1 DAY) r(x) WHERE isodow(x) <= 5) AS fwd,
              (SELECT count(*) FROM range(e + 1, s + 1, INTERVAL 1 DAY) r(x) WHERE isodow(x) <= 5) AS bwd
    FROM d
)
SELECT "index", CHILD, s AS MIS_START_dt, e AS MIS_END_dt,
       CAST(CASE WHEN s IS NULL OR e IS NULL THEN NULL WHEN e >= s THEN fwd ELSE -bwd END AS INTEGER) AS MISSING_DURATION
FROM w
