-- Distinct invoices, cancelled invoices and their share per country.
SELECT country,
       count(DISTINCT invoice_number) AS invoices,
       count(DISTINCT CASE WHEN starts_with(invoice_number, 'C') THEN invoice_number END) AS cancelled,
       CAST(count(DISTINCT CASE WHEN starts_with(invoice_number, 'C') THEN invoice_number END) AS DOUBLE)
         / nullif(count(DISTINCT invoice_number), 0) AS cancel_rate
FROM accepted_purchases
GROUP BY country
