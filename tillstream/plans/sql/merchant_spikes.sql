WITH days AS (
    SELECT merchant, paid_at::DATE AS day, count(*) AS payments, count(DISTINCT nullif(credit_card_num, '')) AS cards
    FROM payments WHERE merchant <> '' AND paid_at IS NOT NULL GROUP BY ALL
)
SELECT d.merchant, d.day, d.payments,
       coalesce(sum(e.payments) FILTER (d.day - e.day <= 7), 0)::BIGINT AS week_before, d.cards
FROM days d JOIN days e ON e.merchant = d.merchant AND e.day < d.day
GROUP BY d.merchant, d.day, d.payments, d.cards
HAVING d.payments >= 10 AND 7 * d.payments > 3 * week_before AND d.day - min(e.day) >= 7
