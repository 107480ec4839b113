-- Ratings of the top-rated mart over 20 equal-width bins between min and max.
WITH mart AS (
    SELECT rating FROM silver_games
    WHERE name IS NOT NULL AND name <> '' AND rating IS NOT NULL AND rating > 0
      AND ratings_count IS NOT NULL AND ratings_count > 100
), s AS (
    SELECT coalesce(min(rating), 0.0) AS lo, coalesce(max(rating), 5.0) AS hi FROM mart
), bins AS (
    SELECT b AS bin, lo + (b - 1) * ((hi - lo) / 20.0) AS lower, lo + b * ((hi - lo) / 20.0) AS upper, lo, hi
    FROM s, range(1, 21) r(b)
), placed AS (
    SELECT CASE WHEN s.hi = s.lo THEN 1
                ELSE (SELECT min(b.bin) FROM bins b WHERE m.rating < b.upper OR b.bin = 20) END AS bin
    FROM mart m, s
)
SELECT CAST(b.bin AS INTEGER) AS bin, b.lower, b.upper, count(p.bin) AS games
FROM bins b LEFT JOIN placed p ON p.bin = b.bin
GROUP BY b.bin, b.lower, b.upper
