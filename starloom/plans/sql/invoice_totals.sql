-- One summary row per invoice.
SELECT invoice_number,
       min(customer_id) AS customer_id,
       min(invoice_date) AS invoice_date,
       count(*) AS lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,3)) AS total
FROM accepted_purchases
GROUP BY invoice_number
