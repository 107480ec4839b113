-- Episodes per placement code within each start year, and the code's share of its year.
WITH c AS (
SELECT CHILD, DECOM, RNE, LS, CIN, PLACE, PLACE_PROVIDER, DEC, REC, REASON_PLACE_CHANGE, URN,
       CASE WHEN regexp_full_match(DECOM, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DECOM, '%d/%m/%Y') AS DATE) END AS DECOM_dt,
       CASE WHEN regexp_full_match(DEC, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DEC, '%d/%m/%Y') AS DATE) END AS DEC_dt
FROM cla_episodes

), g AS (
    SELECT year(DECOM_dt) AS y, PLACE, count(*) AS n FROM c WHERE DECOM_dt IS NOT NULL AND PLACE IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(y AS INTEGER) AS year, 'Placements in a year' AS measure, PLACE AS value, n AS count,
       n * 100.0 / sum(n) OVER (PARTITION BY y) AS percentage FROM g
