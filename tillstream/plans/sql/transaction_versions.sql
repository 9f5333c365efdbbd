WITH marked AS (
    SELECT *, (credit_card_num, user_id, amount, merchant, location, "timestamp") AS content,
           content IS DISTINCT FROM lag(content) OVER (PARTITION BY transaction_id ORDER BY id) AS begins
    FROM arrivals WHERE transaction_id IS NOT NULL
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY transaction_id ORDER BY id)::BIGINT AS version_number FROM marked
),
versions AS (
    SELECT transaction_id, credit_card_num, user_id, amount, merchant, location, "timestamp",
           version_number, count(*) AS deliveries, arg_min(logged_at, id) AS valid_from
    FROM numbered GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY transaction_id ORDER BY version_number) AS valid_to FROM versions
