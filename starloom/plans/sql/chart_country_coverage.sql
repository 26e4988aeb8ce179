-- Entries, distinct songs and mean rank per country chart.
WITH ranks AS (
  SELECT 'us' AS country, artist, song, us AS r FROM accepted_chart
  UNION ALL SELECT 'uk', artist, song, uk FROM accepted_chart
  UNION ALL SELECT 'de', artist, song, de FROM accepted_chart
  UNION ALL SELECT 'fr', artist, song, fr FROM accepted_chart
  UNION ALL SELECT 'ca', artist, song, ca FROM accepted_chart
  UNION ALL SELECT 'au', artist, song, au FROM accepted_chart
), countries AS (
  SELECT unnest(['us', 'uk', 'de', 'fr', 'ca', 'au']) AS country
)
SELECT c.country,
       count(r.r) AS entries,
       count(DISTINCT CASE WHEN r.r IS NOT NULL THEN (coalesce(r.artist, '<null>'), coalesce(r.song, '<null>'), r.artist IS NULL, r.song IS NULL) END) AS songs,
       avg(r.r) AS mean_rank
FROM countries c LEFT JOIN ranks r ON r.country = c.country
GROUP BY c.country
