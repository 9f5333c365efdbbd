WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, location) AS visits FROM payments WHERE user_id <> '' AND finite > 0
)
SELECT user_id, count(*) AS payments, count(*) FILTER (amount > 1000) AS alerts, sum(amount) AS spend,
       max(amount) AS max_amount, list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount,
       count(DISTINCT nullif(credit_card_num, '')) AS cards, count(DISTINCT nullif(merchant, '')) AS merchants,
       first(location ORDER BY visits DESC, location) FILTER (location <> '') AS home_location,
       min(paid_at) AS first_paid, max(paid_at) AS last_paid
FROM used GROUP BY user_id
