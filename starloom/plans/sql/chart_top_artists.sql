-- Ten artists with the most revenue.
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, artist ASC) AS INTEGER) AS rank, artist, revenue, songs
FROM (
  SELECT artist, CAST(coalesce(sum(indicative_revenue), 0) AS DECIMAL(38,9)) AS revenue,
         count(DISTINCT song) AS songs
  FROM accepted_chart WHERE artist IS NOT NULL GROUP BY artist
)
ORDER BY revenue DESC, artist ASC
LIMIT 10
