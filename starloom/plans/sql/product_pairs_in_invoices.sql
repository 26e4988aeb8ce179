-- Pairs of stock codes on at least 20 regular invoices together.
WITH baskets AS (
  SELECT DISTINCT invoice_number, stock_code
  FROM accepted_purchases
  WHERE NOT coalesce(starts_with(invoice_number, 'C'), false)
    AND invoice_number IS NOT NULL AND stock_code IS NOT NULL
)
SELECT a.stock_code AS stock_a, b.stock_code AS stock_b, count(*) AS invoices
FROM baskets a JOIN baskets b ON a.invoice_number = b.invoice_number AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code
HAVING count(*) >= 20
