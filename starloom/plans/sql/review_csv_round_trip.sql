-- Every raw review as text.
SELECT CAST(review_id AS VARCHAR) AS review_id, CAST(user_id AS VARCHAR) AS user_id,
       review_str, source_file
FROM movie_review
