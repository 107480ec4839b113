-- Reliably rated, named games ranked by rating (ties share a rank, gaps follow).
SELECT api_id, name, rating, ratings_count, released,
       rank() OVER (ORDER BY rating DESC) AS rating_rank
FROM silver_games
WHERE name IS NOT NULL AND name <> '' AND rating IS NOT NULL AND rating > 0
  AND ratings_count IS NOT NULL AND ratings_count > 100
