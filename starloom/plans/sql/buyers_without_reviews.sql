-- Buyers with no accepted review.
SELECT customer_id, count(*) AS lines,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,3)) AS net_spend
FROM accepted_purchases
WHERE customer_id IS NOT NULL
  AND CAST(customer_id AS BIGINT) NOT IN (SELECT user_id FROM accepted_reviews)
GROUP BY customer_id
