-- Recency, frequency and monetary value per customer as of 2023-01-01.
SELECT customer_id,
       CAST(DATE '2023-01-01' - CAST(max(CASE WHEN NOT coalesce(starts_with(invoice_number, 'C'), false) THEN invoice_date END) AS DATE) AS INTEGER) AS recency_days,
       count(DISTINCT CASE WHEN NOT coalesce(starts_with(invoice_number, 'C'), false) THEN invoice_number END) AS frequency,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,3)) AS monetary
FROM accepted_purchases
WHERE customer_id IS NOT NULL
GROUP BY customer_id
