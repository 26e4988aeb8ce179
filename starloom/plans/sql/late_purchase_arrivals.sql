-- Accepted purchase lines per landing day (from the file name), late lines and largest delay.
WITH landed AS (
  SELECT TRY_CAST(regexp_extract(p.source_file, '^[^/]+/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS landing_day,
         CAST(p.invoice_date AS DATE) AS invoice_day
  FROM user_purchase p
  WHERE coalesce(length(invoice_number) <= 10, true)
    AND coalesce(length(stock_code) <= 20, true)
    AND coalesce(length(detail) <= 1000, true)
    AND coalesce(abs(round(unit_price, 3)) < 100000, true)
    AND coalesce(length(country) <= 20, true)
)
SELECT landing_day, count(*) AS lines,
       count(*) FILTER (WHERE landing_day - invoice_day > 7) AS late_lines,
       CAST(max(landing_day - invoice_day) AS INTEGER) AS max_delay_days
FROM landed
GROUP BY landing_day
