-- Each cancellation line with the latest earlier sale of the same customer and stock code.
WITH lines AS (
  SELECT * FROM accepted_purchases
  WHERE invoice_number IS NOT NULL AND customer_id IS NOT NULL
    AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
), cancels AS (
  SELECT invoice_number, customer_id, stock_code, invoice_date, quantity
  FROM lines WHERE starts_with(invoice_number, 'C')
), sales AS (
  SELECT customer_id, stock_code, invoice_date, invoice_number
  FROM lines WHERE NOT starts_with(invoice_number, 'C')
), best AS (
  SELECT c.invoice_number AS ci, c.customer_id AS cc, c.stock_code AS cs, c.invoice_date AS cd,
         max({'t': s.invoice_date, 'n': s.invoice_number}) AS m
  FROM cancels c LEFT JOIN sales s
    ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code AND s.invoice_date < c.invoice_date
  GROUP BY ALL
)
SELECT c.invoice_number, c.customer_id, c.stock_code, c.invoice_date, c.quantity,
       b.m.n AS sale_invoice_number, b.m.t AS sale_invoice_date
FROM cancels c JOIN best b
  ON b.ci = c.invoice_number AND b.cc = c.customer_id AND b.cs = c.stock_code AND b.cd = c.invoice_date
