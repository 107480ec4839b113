-- Trips per hour of day and pair of zones, zeros included; each trip counts once.
WITH counted AS (
    SELECT DISTINCT trip_id, CAST(hour(started_at) AS INTEGER) AS hour, origin, destination FROM trips
    WHERE origin IN (SELECT zone_name FROM zones) AND destination IN (SELECT zone_name FROM zones) AND origin <> destination
), n AS (
    SELECT hour, origin, destination, count(*) AS trips FROM counted GROUP BY ALL
), grid AS (
    SELECT CAST(h AS INTEGER) AS hour, o.zone_name AS origin, d.zone_name AS destination FROM range(24) t(h), zones o, zones d
)
SELECT hour, origin, destination, coalesce(trips, 0) AS trips,
       coalesce(100.0 * trips / (SELECT count(*) FROM counted), 0) AS percentage
FROM grid LEFT JOIN n USING (hour, origin, destination)
