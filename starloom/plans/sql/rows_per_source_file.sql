-- Delivered rows per landing file of each raw input.
SELECT 'user_purchase' AS table_name, source_file, count(*) AS total_rows FROM user_purchase GROUP BY source_file
UNION ALL
SELECT 'movie_review', source_file, count(*) FROM movie_review GROUP BY source_file
UNION ALL
SELECT 'log_reviews', source_file, count(*) FROM log_reviews GROUP BY source_file
