-- Lines, net revenue and distinct buyers per country and month.
SELECT country, strftime(invoice_date, '%Y-%m') AS month,
       count(*) AS lines,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,3)) AS net_revenue,
       count(DISTINCT customer_id) AS customers
FROM accepted_purchases
GROUP BY country, strftime(invoice_date, '%Y-%m')
