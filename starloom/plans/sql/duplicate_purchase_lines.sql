-- Raw purchase lines that arrive more than once.
SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price,
       customer_id, country, source_file, count(*) AS copies
FROM user_purchase
GROUP BY ALL
HAVING count(*) > 1
