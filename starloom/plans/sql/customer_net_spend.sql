-- Invoices, lines, gross spend, returns and net spend per customer.
SELECT customer_id,
       count(DISTINCT invoice_number) AS invoices,
       count(*) AS lines,
       CAST(coalesce(sum(CASE WHEN NOT coalesce(starts_with(invoice_number, 'C'), false) THEN quantity * unit_price END), 0) AS DECIMAL(38,3)) AS gross_spend,
       CAST(coalesce(sum(CASE WHEN coalesce(starts_with(invoice_number, 'C'), false) THEN quantity * unit_price END), 0) AS DECIMAL(38,3)) AS returns,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,3)) AS net_spend
FROM accepted_purchases
WHERE customer_id IS NOT NULL
GROUP BY customer_id
