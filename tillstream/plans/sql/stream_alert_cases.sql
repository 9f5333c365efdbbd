WITH spaced AS (
    SELECT *, coalesce(paid_us - lag(paid_us) OVER (PARTITION BY user_id ORDER BY paid_us) > 1800000000, true) AS opens
    FROM arrivals WHERE transaction_id IS NOT NULL AND user_id <> '' AND paid_us IS NOT NULL AND finite > 1000
),
bundled AS (
    SELECT *, max(paid_at) FILTER (opens) OVER (PARTITION BY user_id ORDER BY paid_us) AS case_start FROM spaced
)
SELECT user_id, case_start, max(paid_at) AS case_end,
       count(DISTINCT transaction_id) AS alerts, max(amount) AS max_amount
FROM bundled GROUP BY ALL
