-- Row counts of the catalogue's landing and silver tables.
SELECT 'bronze_games' AS table_name, count(*) AS rows FROM bronze_games
UNION ALL SELECT 'bronze_genres', count(*) FROM bronze_genres
UNION ALL SELECT 'bronze_platforms', count(*) FROM bronze_platforms
UNION ALL SELECT 'silver_games', count(*) FROM silver_games
UNION ALL SELECT 'game_pages', count(*) FROM game_pages
