WITH spaced AS (
    SELECT *, paid_us - lag(paid_us) OVER (
        PARTITION BY credit_card_num, merchant, amount ORDER BY paid_us, transaction_id
    ) AS gap_us
    FROM payments WHERE credit_card_num <> '' AND merchant <> '' AND finite > 0 AND paid_us IS NOT NULL
)
SELECT transaction_id,
       last_value(CASE WHEN gap_us IS NULL OR gap_us > 60000000 THEN transaction_id END IGNORE NULLS) OVER (
           PARTITION BY credit_card_num, merchant, amount ORDER BY paid_us, transaction_id
       ) AS original_id,
       merchant, amount, gap_us
FROM spaced
QUALIFY gap_us <= 60000000
