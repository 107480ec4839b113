-- Top-rated mart rows at or above the default threshold max(4.0, lowest rating).
WITH mart AS (
    SELECT api_id, name, rating, ratings_count, released, rank() OVER (ORDER BY rating DESC) AS rating_rank
    FROM silver_games
    WHERE name IS NOT NULL AND name <> '' AND rating IS NOT NULL AND rating > 0
      AND ratings_count IS NOT NULL AND ratings_count > 100
)
SELECT * FROM mart WHERE rating >= greatest(4.0, (SELECT coalesce(min(rating), 0.0) FROM mart))
