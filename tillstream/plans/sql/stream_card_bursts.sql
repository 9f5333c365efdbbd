SELECT credit_card_num, window_start, count(DISTINCT transaction_id) AS payments, max(finite) AS max_amount
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, paid_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM arrivals WHERE transaction_id IS NOT NULL AND credit_card_num <> '' AND paid_at IS NOT NULL
)
GROUP BY ALL
HAVING count(DISTINCT transaction_id) >= 4
