-- The matrix in wide form for the given zone list, both axes alphabetical.
WITH m AS (
WITH z AS (SELECT DISTINCT zone_name FROM zones WHERE zone_name IS NOT NULL),
grid AS (SELECT o.zone_name AS origin, d.zone_name AS destination FROM z o, z d),
c AS (
    SELECT origin, destination, count(*) AS n FROM trips
    WHERE origin IS NOT NULL AND destination IS NOT NULL AND origin <> destination
    GROUP BY origin, destination
)
SELECT g.origin, g.destination,
       CASE WHEN g.origin = g.destination THEN 0 ELSE coalesce(c.n, 0) END AS trips
FROM grid g LEFT JOIN c ON g.origin = c.origin AND g.destination = c.destination
)
SELECT origin,
       sum(trips) FILTER (WHERE destination = 'Aldermoor') AS "Aldermoor",
       sum(trips) FILTER (WHERE destination = 'Bexcombe') AS "Bexcombe",
       sum(trips) FILTER (WHERE destination = 'Corrowby') AS "Corrowby",
       sum(trips) FILTER (WHERE destination = 'Dunsleat') AS "Dunsleat",
       sum(trips) FILTER (WHERE destination = 'Eastwyke') AS "Eastwyke",
       sum(trips) FILTER (WHERE destination = 'Fallowmere') AS "Fallowmere",
       sum(trips) FILTER (WHERE destination = 'Gorsehaven') AS "Gorsehaven",
       sum(trips) FILTER (WHERE destination = 'Harrowfield') AS "Harrowfield"
FROM m GROUP BY origin ORDER BY origin
