SELECT coalesce(merchant, '') AS merchant, count(*) AS payments, count(*) FILTER (finite > 1000) AS alerts,
       coalesce(sum(finite) FILTER (finite > 0), 0) AS spend
FROM latest_arrivals GROUP BY 1
