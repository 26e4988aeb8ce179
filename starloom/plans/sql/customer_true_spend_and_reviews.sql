-- Uninflated spend next to review counts per customer.
WITH spend AS (
  SELECT CAST(customer_id AS BIGINT) AS customer_id,
         CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,3)) AS spend
  FROM accepted_purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
), rev AS (
  SELECT user_id AS customer_id, count(*) AS reviews, CAST(sum(positive_review) AS BIGINT) AS positives
  FROM accepted_reviews GROUP BY user_id
)
SELECT coalesce(s.customer_id, r.customer_id) AS customer_id, s.spend,
       coalesce(r.reviews, 0) AS reviews, coalesce(r.positives, 0) AS positives
FROM spend s FULL OUTER JOIN rev r ON s.customer_id = r.customer_id
