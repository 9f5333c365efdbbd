SELECT id, a.transaction_id, a.user_id, a.amount, a.merchant, a.location, a."timestamp",
       min(p.reviewed_at) AS blocked_at
FROM arrivals a JOIN payments p ON translate(a.credit_card_num, ' -', '') = translate(p.credit_card_num, ' -', '')
WHERE translate(a.credit_card_num, ' -', '') <> '' AND p.confirmed_fraud AND p.reviewed_at < a.logged_at
GROUP BY ALL
