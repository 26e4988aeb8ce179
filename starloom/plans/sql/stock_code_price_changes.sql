-- Days on which a product's lowest selling price changes.
WITH daily AS (
  SELECT stock_code, CAST(invoice_date AS DATE) AS day, min(unit_price) AS price
  FROM accepted_purchases
  WHERE quantity > 0 AND unit_price IS NOT NULL AND invoice_date IS NOT NULL
  GROUP BY stock_code, CAST(invoice_date AS DATE)
), prev AS (
  SELECT stock_code, day, price, lag(price) OVER (PARTITION BY stock_code ORDER BY day) AS old_price
  FROM daily
)
SELECT stock_code, day AS change_date, old_price, price AS new_price
FROM prev WHERE old_price IS NOT NULL AND old_price <> price
