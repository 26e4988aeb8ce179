-- Accepted reviews, distinct review ids and positives per reviewer.
SELECT user_id, count(*) AS reviews, count(DISTINCT review_id) AS distinct_reviews,
       CAST(sum(positive_review) AS BIGINT) AS positives
FROM accepted_reviews
GROUP BY user_id
