WITH used AS (SELECT * FROM payments WHERE credit_card_num <> '' AND paid_us IS NOT NULL)
SELECT p.transaction_id,
       count(*) FILTER (p.paid_us - e.paid_us <= 3600000000) AS count_1h,
       count(*) FILTER (p.paid_us - e.paid_us <= 86400000000) AS count_24h,
       coalesce(sum(e.finite) FILTER (p.paid_us - e.paid_us <= 86400000000 AND e.finite > 0), 0) AS spend_24h,
       min(p.paid_us - e.paid_us) AS since_previous_us
FROM used p LEFT JOIN used e ON e.credit_card_num = p.credit_card_num AND e.paid_us < p.paid_us
GROUP BY p.transaction_id
