-- Songs ranked first per month and country.
SELECT month, country, artist, song, count(*) AS entries FROM (
  SELECT month, 'us' AS country, artist, song FROM accepted_chart WHERE us = 1
  UNION ALL SELECT month, 'uk', artist, song FROM accepted_chart WHERE uk = 1
  UNION ALL SELECT month, 'de', artist, song FROM accepted_chart WHERE de = 1
  UNION ALL SELECT month, 'fr', artist, song FROM accepted_chart WHERE fr = 1
  UNION ALL SELECT month, 'ca', artist, song FROM accepted_chart WHERE ca = 1
  UNION ALL SELECT month, 'au', artist, song FROM accepted_chart WHERE au = 1
)
GROUP BY month, country, artist, song
