-- Header without the index column: parsed dates, ethnic group, age at 2014-03-31 and age band.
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
