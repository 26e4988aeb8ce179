-- Entries, distinct (artist, song) pairs and revenue per month.
SELECT month, count(*) AS entries,
       count(DISTINCT (coalesce(artist, '<null>'), coalesce(song, '<null>'), artist IS NULL, song IS NULL)) AS songs,
       CAST(sum(indicative_revenue) AS DECIMAL(38,9)) AS total_revenue
FROM accepted_chart
GROUP BY month
