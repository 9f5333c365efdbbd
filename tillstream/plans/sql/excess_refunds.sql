WITH booked AS (
    SELECT *, CASE WHEN abs(amount) < 1e11 THEN amount ELSE 0 END::VARCHAR::DECIMAL(38, 18) AS ordinary,
           CASE WHEN abs(amount) < 1e11 THEN 0 ELSE amount END AS absurd
    FROM payments WHERE credit_card_num <> '' AND merchant <> '' AND finite IS NOT NULL AND paid_us IS NOT NULL
),
balances AS (
    SELECT *, coalesce(sum(ordinary) OVER earlier, 0) AS ordinary_sum, coalesce(sum(absurd) OVER earlier, 0) AS absurd_sum
    FROM booked
    WINDOW earlier AS (
        PARTITION BY credit_card_num, merchant ORDER BY paid_us, transaction_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT transaction_id, user_id, merchant, amount, ordinary_sum::DOUBLE + absurd_sum AS balance,
       least(-amount, -(ordinary_sum + ordinary)::DOUBLE - (absurd_sum + absurd)) AS excess
FROM balances WHERE excess > 0
