SELECT a.id, a.transaction_id, a.user_id, a.amount,
       count(h.transaction_id) AS history_payments, max(h.finite) AS history_max,
       CASE WHEN a.credit_card_num <> ''
            THEN count(*) FILTER (h.credit_card_num = a.credit_card_num) = 0 END AS new_card,
       CASE WHEN a.merchant <> '' THEN count(*) FILTER (h.merchant = a.merchant) = 0 END AS new_merchant,
       CASE WHEN a.location <> '' THEN count(*) FILTER (h.location = a.location) = 0 END AS new_location
FROM arrivals a LEFT JOIN payments h ON h.user_id = a.user_id AND a.user_id <> ''
WHERE a.finite > 1000
GROUP BY a.id, a.transaction_id, a.user_id, a.amount, a.credit_card_num, a.merchant, a.location
