WITH used AS (
    SELECT *, min(paid_us) FILTER (confirmed_fraud) OVER (PARTITION BY credit_card_num) AS fraud_us
    FROM payments WHERE credit_card_num <> '' AND paid_us IS NOT NULL
),
merchants AS (
    SELECT merchant, count(DISTINCT credit_card_num) AS cards,
           count(DISTINCT credit_card_num) FILTER (fraud_us - paid_us BETWEEN 1 AND 30 * 86400000000) AS hit_cards
    FROM used WHERE merchant <> '' GROUP BY merchant
)
SELECT *, hit_cards / cards AS hit_rate, hit_rate / (SELECT sum(hit_cards) / sum(cards) FROM merchants) AS lift
FROM merchants WHERE hit_cards > 0
