SELECT ['day_location', 'day', 'location', 'total'][grouping(day, town) + 1] AS level, day, town AS location,
       count(*) AS payments, count(*) FILTER (finite > 1000) AS alerts, count(*) FILTER (finite > 10000) AS flagged,
       coalesce(sum(finite) FILTER (finite > 0), 0) AS spend,
       coalesce(sum(finite) FILTER (finite > 1000), 0) AS alert_spend
FROM (SELECT paid_at::DATE AS day, coalesce(location, '') AS town, finite FROM payments)
WHERE day IS NOT NULL AND finite IS NOT NULL
GROUP BY CUBE (day, town)
