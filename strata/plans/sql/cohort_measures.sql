-- All cohort measures as one long table.
SELECT measure, CAST(NULL AS INTEGER) AS year, value, count, percentage FROM (
WITH c AS (
WITH h AS (
    SELECT CHILD, SEX, DOB, ETHNIC, UPN, MC_DOB,
           CASE WHEN regexp_full_match(DOB, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DOB, '%d/%m/%Y') AS DATE) END AS DOB_dt,
           CASE WHEN regexp_full_match(MC_DOB, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(MC_DOB, '%d/%m/%Y') AS DATE) END AS MC_DOB_dt,
           CASE WHEN ETHNIC IN ('WBRI', 'WIRI', 'WIRT', 'WROM', 'WOTH') THEN 'White'
                WHEN ETHNIC IN ('MWBC', 'MWBA', 'MWAS', 'MOTH') THEN 'Mixed'
                WHEN ETHNIC IN ('AIND', 'APKN', 'ABAN', 'AOTH') THEN 'Asian'
                WHEN ETHNIC IN ('BCRB', 'BAFR', 'BOTH') THEN 'Black'
                WHEN ETHNIC = 'CHNE' THEN 'Chinese'
                WHEN ETHNIC = 'OOTH' THEN 'Other'
                WHEN ETHNIC = 'REFU' THEN 'Refused'
                WHEN ETHNIC = 'NOBT' THEN 'Not Obtained' END AS ETHNICITY
    FROM cla_header
), a AS (
    SELECT *, CAST(CASE WHEN DOB_dt IS NULL THEN NULL
                        WHEN DOB_dt <= DATE '2014-03-31' THEN date_sub('year', DOB_dt, DATE '2014-03-31')
                        ELSE -date_sub('year', DATE '2014-03-31', DOB_dt) END AS INTEGER) AS AGE
    FROM h
)
SELECT *, CASE WHEN AGE IS NULL THEN 'f) Age error'
               WHEN AGE < 1 THEN 'a) Under 1 year'
               WHEN AGE < 5 THEN 'b) 1 to 4 years'
               WHEN AGE < 10 THEN 'c) 5 to 9 years'
               WHEN AGE < 16 THEN 'd) 10 to 16 years'
               ELSE 'e) 16 years and over' END AS AGE_BUCKETS
FROM a

), g AS (
    SELECT ETHNICITY AS value, count(*) AS n FROM c WHERE ETHNICITY IS NOT NULL GROUP BY ETHNICITY
)
SELECT 'Header - Ethnicities' AS measure, CAST(value AS VARCHAR) AS value, n AS count, n * 100.0 / (SELECT sum(n) FROM g) AS percentage FROM g
)
UNION ALL
SELECT measure, CAST(NULL AS INTEGER) AS year, value, count, percentage FROM (
WITH c AS (
WITH h AS (
    SELECT CHILD, SEX, DOB, ETHNIC, UPN, MC_DOB,
           CASE WHEN regexp_full_match(DOB, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DOB, '%d/%m/%Y') AS DATE) END AS DOB_dt,
           CASE WHEN regexp_full_match(MC_DOB, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(MC_DOB, '%d/%m/%Y') AS DATE) END AS MC_DOB_dt,
           CASE WHEN ETHNIC IN ('WBRI', 'WIRI', 'WIRT', 'WROM', 'WOTH') THEN 'White'
                WHEN ETHNIC IN ('MWBC', 'MWBA', 'MWAS', 'MOTH') THEN 'Mixed'
                WHEN ETHNIC IN ('AIND', 'APKN', 'ABAN', 'AOTH') THEN 'Asian'
                WHEN ETHNIC IN ('BCRB', 'BAFR', 'BOTH') THEN 'Black'
                WHEN ETHNIC = 'CHNE' THEN 'Chinese'
                WHEN ETHNIC = 'OOTH' THEN 'Other'
                WHEN ETHNIC = 'REFU' THEN 'Refused'
                WHEN ETHNIC = 'NOBT' THEN 'Not Obtained' END AS ETHNICITY
    FROM cla_header
), a AS (
    SELECT *, CAST(CASE WHEN DOB_dt IS NULL THEN NULL
                        WHEN DOB_dt <= DATE '2014-03-31' THEN date_sub('year', DOB_dt, DATE '2014-03-31')
                        ELSE -date_sub('year', DATE '2014-03-31', DOB_dt) END AS INTEGER) AS AGE
    FROM h
)
SELECT *, CASE WHEN AGE IS NULL THEN 'f) Age error'
               WHEN AGE < 1 THEN 'a) Under 1 year'
               WHEN AGE < 5 THEN 'b) 1 to 4 years'
               WHEN AGE < 10 THEN 'c) 5 to 9 years'
               WHEN AGE < 16 THEN 'd) 10 to 16 years'
               ELSE 'e) 16 years and over' END AS AGE_BUCKETS
FROM a

), g AS (
    SELECT AGE_BUCKETS AS value, count(*) AS n FROM c WHERE AGE_BUCKETS IS NOT NULL GROUP BY AGE_BUCKETS
)
SELECT 'Header - Age Buckets' AS measure, CAST(value AS VARCHAR) AS value, n AS count, n * 100.0 / (SELECT sum(n) FROM g) AS percentage FROM g
)
UNION ALL
SELECT measure, CAST(NULL AS INTEGER) AS year, value, count, percentage FROM (
WITH c AS (
SELECT CHILD, DECOM, RNE, LS, CIN, PLACE, PLACE_PROVIDER, DEC, REC, REASON_PLACE_CHANGE, URN,
       CASE WHEN regexp_full_match(DECOM, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DECOM, '%d/%m/%Y') AS DATE) END AS DECOM_dt,
       CASE WHEN regexp_full_match(DEC, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DEC, '%d/%m/%Y') AS DATE) END AS DEC_dt
FROM cla_episodes

), g AS (
    SELECT year(DECOM_dt) AS y, count(*) AS n FROM c WHERE DECOM_dt IS NOT NULL GROUP BY 1
)
SELECT 'Measures starting per year' AS measure, CAST(y AS VARCHAR) AS value, n AS count, n * 100.0 / (SELECT sum(n) FROM g) AS percentage FROM g
)
UNION ALL
SELECT measure, CAST(NULL AS INTEGER) AS year, value, count, percentage FROM (
WITH kids AS (SELECT DISTINCT CHILD FROM cla_episodes),
flagged AS (
    SELECT CASE WHEN CHILD IN (SELECT CHILD FROM cla_missing WHERE CHILD IS NOT NULL) THEN 'Yes' ELSE 'No' END AS v FROM kids
), g AS (SELECT v, count(*) AS n FROM flagged GROUP BY v)
SELECT 'CYP with episodes who have been missing' AS measure, v AS value, n AS count,
       n * 100.0 / (SELECT sum(n) FROM g) AS percentage FROM g
)
UNION ALL
SELECT measure, year, value, count, percentage FROM (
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
)
UNION ALL
SELECT event_type AS measure, CAST(NULL AS INTEGER) AS year, CAST(events AS VARCHAR) AS value, children AS count, CAST(NULL AS DOUBLE) AS percentage FROM (
WITH per AS (SELECT CHILD, count(*) AS n FROM cla_episodes GROUP BY CHILD)
SELECT 'Number of Epsiodes' AS event_type, CAST(n AS INTEGER) AS events, count(*) AS children FROM per GROUP BY n
)
