SELECT transaction_id, a.credit_card_num, a.user_id, a.amount, a.merchant, a.location, a."timestamp",
       CASE WHEN p.transaction_id IS NULL THEN 'insert'
            WHEN (a.credit_card_num, a.user_id, a.amount, a.merchant, a.location, a."timestamp")
                 IS NOT DISTINCT FROM (p.credit_card_num, p.user_id, p.amount, p.merchant, p.location, p."timestamp")
            THEN 'unchanged'
            ELSE 'update' END AS action,
       deliveries
FROM latest_arrivals a LEFT JOIN processed_transactions p USING (transaction_id)
