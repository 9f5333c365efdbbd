SELECT id, coalesce(modified_at, logged_at) AS changed_at,
       transaction_id, credit_card_num, user_id, amount, merchant, location, "timestamp"
FROM arrivals
WHERE changed_at > '2025-03-20'
   OR (changed_at = '2025-03-20' AND coalesce(id > (SELECT max(id) FROM arrivals WHERE logged_at < '2025-03-18'), true))
