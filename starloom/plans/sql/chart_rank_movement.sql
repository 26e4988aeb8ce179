-- Month-over-month rank movement per song and country chart.
WITH ranks AS (
  SELECT artist, song, 'us' AS country, month, us AS r FROM accepted_chart
  UNION ALL SELECT artist, song, 'uk', month, uk FROM accepted_chart
  UNION ALL SELECT artist, song, 'de', month, de FROM accepted_chart
  UNION ALL SELECT artist, song, 'fr', month, fr FROM accepted_chart
  UNION ALL SELECT artist, song, 'ca', month, ca FROM accepted_chart
  UNION ALL SELECT artist, song, 'au', month, au FROM accepted_chart
), monthly AS (
  SELECT artist, song, country, month, min(r) AS rank
  FROM ranks WHERE r IS NOT NULL AND month IS NOT NULL
  GROUP BY artist, song, country, month
)
SELECT artist, song, country, month, CAST(rank AS INTEGER) AS rank,
       lag(month) OVER w AS previous_month,
       CAST(lag(rank) OVER w AS INTEGER) AS previous_rank,
       CAST(lag(rank) OVER w - rank AS INTEGER) AS rank_change
FROM monthly
WINDOW w AS (PARTITION BY artist, song, country ORDER BY month)
