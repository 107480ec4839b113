-- Trips with both ends present and different; repeats kept.
SELECT * FROM trips WHERE origin IS NOT NULL AND destination IS NOT NULL AND origin <> destination
