-- Rejected purchase lines with the first rule they break.
SELECT * FROM (
  SELECT *,
         CASE WHEN length(invoice_number) > 10 THEN 'invoice_number_too_long'
              WHEN length(stock_code) > 20 THEN 'stock_code_too_long'
              WHEN length(detail) > 1000 THEN 'detail_too_long'
              WHEN abs(round(unit_price, 3)) >= 100000 THEN 'unit_price_overflow'
              WHEN length(country) > 20 THEN 'country_too_long'
         END AS reason
  FROM user_purchase
) WHERE reason IS NOT NULL
