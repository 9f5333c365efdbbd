SELECT date_trunc('hour', paid_at) AS hour_start, coalesce(location, '') AS location, count(*) AS payments,
       count(*) FILTER (amount > 1000) AS alerts, count(*) FILTER (amount > 10000) AS flagged,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS spend
FROM (
    SELECT DISTINCT transaction_id, credit_card_num, user_id, amount, merchant, location, "timestamp", paid_at
    FROM arrivals WHERE transaction_id IS NOT NULL AND paid_at IS NOT NULL AND finite IS NOT NULL
)
GROUP BY 1, 2
