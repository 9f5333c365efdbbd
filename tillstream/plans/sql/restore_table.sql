SELECT transaction_id, credit_card_num, user_id, amount, merchant, location, "timestamp", logged_at,
       coalesce(modified_at > TIMESTAMP '2025-03-16', false) AS edited_later
FROM (
    FROM processed_transactions
    UNION ALL BY NAME
    FROM arrivals WHERE transaction_id IS NOT NULL AND logged_at <= TIMESTAMP '2025-03-16'
)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY id DESC NULLS LAST) = 1
