SELECT merchant, count(*) AS payments, count(*) FILTER (finite > 1000) AS alerts,
       count(confirmed_fraud) AS reviewed, count(*) FILTER (confirmed_fraud) AS confirmed,
       confirmed / nullif(reviewed, 0) AS fraud_rate,
       coalesce(sum(finite) FILTER (confirmed_fraud AND finite > 0), 0) AS fraud_spend,
       rank() OVER (ORDER BY confirmed DESC, alerts DESC) AS risk_rank
FROM payments WHERE merchant <> '' GROUP BY merchant
