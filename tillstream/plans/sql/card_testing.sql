SELECT a.transaction_id, a.user_id, a.amount, count(*) AS probes,
       count(DISTINCT nullif(p.merchant, '')) AS probe_merchants, min(p.paid_at) AS first_probe
FROM payments a JOIN payments p USING (credit_card_num)
WHERE credit_card_num <> '' AND a.finite > 1000 AND p.finite > 0 AND p.finite < 5
  AND a.paid_us - p.paid_us BETWEEN 1 AND 3600000000
GROUP BY ALL
HAVING count(*) >= 3
