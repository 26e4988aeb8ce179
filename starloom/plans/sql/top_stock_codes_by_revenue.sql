-- Ten products with the highest net revenue per country.
SELECT country, CAST(rnk AS INTEGER) AS rank, stock_code, net_revenue FROM (
  SELECT country, stock_code, net_revenue,
         row_number() OVER (PARTITION BY country ORDER BY net_revenue DESC, stock_code ASC NULLS LAST) AS rnk
  FROM (
    SELECT country, stock_code,
           CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,3)) AS net_revenue
    FROM accepted_purchases
    WHERE country IS NOT NULL
    GROUP BY country, stock_code
  )
) WHERE rnk <= 10
