WITH event_times AS (
    SELECT DISTINCT "timestamp", epoch_us(try_cast("timestamp" AS TIMESTAMPTZ)) AS paid_us
    FROM (SELECT "timestamp" FROM processed_transactions UNION SELECT "timestamp" FROM transaction_log)
    WHERE regexp_full_match(
        "timestamp",
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))'
    )
),
payments AS (
    SELECT p.*, paid_us, make_timestamp(paid_us) AS paid_at, confirmed_fraud,
           make_timestamp(epoch_us(reviewed_at)) AS reviewed_at,
           CASE WHEN isfinite(amount) THEN amount END AS finite
    FROM processed_transactions p
    LEFT JOIN event_times USING ("timestamp")
    LEFT JOIN fraud_labels USING (transaction_id)
),
arrivals AS (
    SELECT l.* EXCLUDE (logged_at, modified_at), paid_us, make_timestamp(paid_us) AS paid_at,
           make_timestamp(epoch_us(logged_at)) AS logged_at,
           make_timestamp(epoch_us(modified_at)) AS modified_at,
           CASE WHEN isfinite(amount) THEN amount END AS finite
    FROM transaction_log l LEFT JOIN event_times USING ("timestamp")
),
latest_arrivals AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS deliveries
    FROM arrivals
    WHERE transaction_id IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY transaction_id)
),
messages AS (
    SELECT * REPLACE (make_timestamp(epoch_us(msg_time)) AS msg_time)
    FROM (
        FROM raw_transactions
        UNION ALL BY NAME FROM json_transactions
        UNION ALL BY NAME FROM clean_transactions
        UNION ALL BY NAME FROM dead_letters
    )
)
