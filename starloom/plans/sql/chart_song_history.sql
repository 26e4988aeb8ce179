-- Chart career per (artist, song).
SELECT artist, song, count(DISTINCT month) AS months, min(position) AS best_position,
       CAST(sum(indicative_revenue) AS DECIMAL(38,9)) AS total_revenue,
       min(month) AS first_month, max(month) AS last_month
FROM accepted_chart
GROUP BY artist, song
