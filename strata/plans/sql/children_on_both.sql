-- Children present in both the episodes and the missing-spells tables.
SELECT DISTINCT CHILD FROM cla_episodes WHERE CHILD IN (SELECT CHILD FROM cla_missing)
