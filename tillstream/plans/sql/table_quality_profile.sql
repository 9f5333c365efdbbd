WITH texts AS (
    FROM (SELECT * EXCLUDE (amount, finite, paid_at, confirmed_fraud) FROM payments)
    UNPIVOT INCLUDE NULLS (
        value FOR field_name IN (transaction_id, credit_card_num, user_id, merchant, location, "timestamp")
    )
)
SELECT field_name, count(*) AS row_count, count(*) - count(value) AS nulls, count(DISTINCT value) AS distinct_values,
       count(value) FILTER (CASE WHEN field_name = 'timestamp' THEN paid_us IS NULL ELSE value = '' END) AS unusable,
       max(length(value)) AS max_length
FROM texts GROUP BY field_name
UNION ALL
SELECT 'amount', count(*), count(*) - count(amount), count(DISTINCT amount),
       count(amount) FILTER (finite IS NULL OR finite <= 0), NULL
FROM payments
