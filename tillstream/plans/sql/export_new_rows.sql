WITH polled AS (
    SELECT *,
           CASE WHEN logged_at < '2025-03-11' THEN 1 WHEN logged_at < '2025-03-21' THEN 2 ELSE 3 END AS poll
    FROM arrivals
)
SELECT poll, id, transaction_id, credit_card_num, user_id, amount, merchant, location, "timestamp"
FROM polled p
WHERE id > ALL (SELECT id FROM polled earlier WHERE earlier.poll < p.poll)
