WITH judged_payments AS (
    SELECT location, confirmed_fraud, (hour(paid_at) // 6 * 6)::INT AS from_hour,
           CASE WHEN amount >= 10000 THEN 10000 WHEN amount >= 1000 THEN 1000 WHEN amount >= 100 THEN 100
                WHEN amount >= 10 THEN 10 WHEN amount >= 1 THEN 1 ELSE 0 END AS amount_from
    FROM payments WHERE finite > 0 AND location <> '' AND paid_at IS NOT NULL AND confirmed_fraud IS NOT NULL
),
segments AS (
    SELECT location, amount_from, from_hour, count(*) AS judged, count(*) FILTER (confirmed_fraud) AS frauds,
           frauds / judged AS fraud_rate
    FROM judged_payments GROUP BY CUBE (location, amount_from, from_hour)
)
SELECT *, (fraud_rate + 1.96 ** 2 / (2 * judged)
           - 1.96 * sqrt(fraud_rate * (1 - fraud_rate) / judged + 1.96 ** 2 / (4 * judged ** 2)))
          / (1 + 1.96 ** 2 / judged) / (SELECT nullif(avg(confirmed_fraud::INT), 0) FROM judged_payments) AS sure_lift
FROM segments WHERE sure_lift >= 1.5
