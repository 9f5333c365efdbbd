SELECT paid_at::DATE AS day, row_number() OVER (PARTITION BY day ORDER BY amount DESC, transaction_id)::INT AS place,
       transaction_id, user_id, amount, merchant, location, "timestamp", count(*) OVER (PARTITION BY day) AS waiting
FROM payments
WHERE paid_at IS NOT NULL AND finite > 1000 AND confirmed_fraud IS NULL
QUALIFY place <= 20
