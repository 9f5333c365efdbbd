WITH recent AS (
    SELECT *, list_sort(list(amount) OVER (
        PARTITION BY user_id ORDER BY paid_us, transaction_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    )) AS baseline
    FROM payments WHERE user_id <> '' AND finite > 0 AND paid_us IS NOT NULL
)
SELECT transaction_id, user_id, amount, baseline[(len(baseline) + 1) // 2] AS usual_amount,
       len(baseline)::INT AS baseline_rows, amount <= 1000 AS below_alert
FROM recent WHERE baseline_rows >= 5 AND amount > 10 * usual_amount
