SELECT transaction_id, location, lag(transaction_id) OVER w AS previous_id,
       lag(location) OVER w AS previous_location, paid_us - lag(paid_us) OVER w AS gap_us
FROM payments
WHERE credit_card_num <> '' AND location <> '' AND paid_us IS NOT NULL
WINDOW w AS (PARTITION BY credit_card_num ORDER BY paid_us, transaction_id)
QUALIFY gap_us <= 3600000000 AND lower(location) <> lower(previous_location)
