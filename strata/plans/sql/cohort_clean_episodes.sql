-- Episodes without the index column, with strict day/month/year dates parsed (bad text gives null).
SELECT CHILD, DECOM, RNE, LS, CIN, PLACE, PLACE_PROVIDER, DEC, REC, REASON_PLACE_CHANGE, URN,
       CASE WHEN regexp_full_match(DECOM, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DECOM, '%d/%m/%Y') AS DATE) END AS DECOM_dt,
       CASE WHEN regexp_full_match(DEC, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DEC, '%d/%m/%Y') AS DATE) END AS DEC_dt
FROM cla_episodes
