-- Purchase lines the typed load accepts: strings within their limits (NULL
-- always fits) and the price, rounded half away from zero to 3 decimals,
-- below 100000 in absolute value.
SELECT invoice_number, stock_code, detail, quantity, invoice_date,
       CAST(CASE WHEN abs(round(unit_price, 3)) < 100000 THEN round(unit_price, 3) END AS DECIMAL(8,3)) AS unit_price,
       customer_id, country
FROM user_purchase
WHERE coalesce(length(invoice_number) <= 10, true)
  AND coalesce(length(stock_code) <= 20, true)
  AND coalesce(length(detail) <= 1000, true)
  AND coalesce(abs(round(unit_price, 3)) < 100000, true)
  AND coalesce(length(country) <= 20, true)
