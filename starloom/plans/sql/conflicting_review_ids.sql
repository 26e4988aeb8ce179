-- Review ids with more than one distinct (user_id, text) pair.
SELECT review_id, count(*) AS rows,
       count(DISTINCT (coalesce(CAST(user_id AS VARCHAR), '<null>'), coalesce(review_str, '<null>'), user_id IS NULL, review_str IS NULL)) AS variants
FROM movie_review
WHERE review_id IS NOT NULL
GROUP BY review_id
HAVING variants > 1
