-- Header ETHNIC values (null included) outside the twenty known codes.
SELECT ETHNIC AS ethnic, count(*) AS header_rows FROM cla_header
WHERE ETHNIC IS NULL OR ETHNIC NOT IN ('WBRI', 'WIRI', 'WIRT', 'WROM', 'WOTH', 'MWBC', 'MWBA', 'MWAS', 'MOTH', 'AIND',
                                      'APKN', 'ABAN', 'AOTH', 'BCRB', 'BAFR', 'BOTH', 'CHNE', 'OOTH', 'REFU', 'NOBT')
GROUP BY ETHNIC
