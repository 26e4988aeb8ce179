-- Active customers per first-purchase month and months since it.
WITH activity AS (
  SELECT DISTINCT customer_id, year(invoice_date) * 12 + month(invoice_date) - 1 AS m
  FROM accepted_purchases
  WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND NOT coalesce(starts_with(invoice_number, 'C'), false)
), cohorts AS (
  SELECT customer_id, min(m) AS cohort FROM activity GROUP BY customer_id
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort
)
SELECT printf('%04d-%02d', c.cohort // 12, c.cohort % 12 + 1) AS cohort_month,
       CAST(a.m - c.cohort AS INTEGER) AS months_since,
       count(*) AS active,
       s.cohort_size
FROM activity a JOIN cohorts c USING (customer_id) JOIN sizes s ON s.cohort = c.cohort
GROUP BY c.cohort, a.m - c.cohort, s.cohort_size
