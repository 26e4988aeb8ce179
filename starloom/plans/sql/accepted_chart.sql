-- Chart rows whose month, artist and song fit 10, 100 and 100 characters.
SELECT month, position, artist, song, indicative_revenue, us, uk, de, fr, ca, au
FROM chart_data
WHERE coalesce(length(month) <= 10, true)
  AND coalesce(length(artist) <= 100, true)
  AND coalesce(length(song) <= 100, true)
