SELECT credit_card_num, merchant, paid_at::DATE AS day, count(*) AS payments, round(sum(amount), 2) AS total,
       min(paid_at) AS first_paid, max(paid_at) AS last_paid
FROM payments
WHERE credit_card_num <> '' AND merchant <> '' AND paid_at IS NOT NULL AND finite > 0 AND finite <= 1000
GROUP BY ALL
HAVING count(*) >= 2 AND total > 1000
