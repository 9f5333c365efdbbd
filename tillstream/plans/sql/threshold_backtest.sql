WITH judged AS (SELECT finite, confirmed_fraud FROM payments WHERE finite IS NOT NULL AND confirmed_fraud IS NOT NULL),
counts AS (
    SELECT threshold,
           (SELECT count(*) FROM judged WHERE finite > threshold AND confirmed_fraud) AS true_hits,
           (SELECT count(*) FROM judged WHERE finite > threshold AND NOT confirmed_fraud) AS false_hits,
           (SELECT count(*) FROM judged WHERE finite <= threshold AND confirmed_fraud) AS missed
    FROM (SELECT finite AS threshold FROM judged UNION SELECT 1000 UNION SELECT 10000)
)
SELECT *, true_hits / nullif(true_hits + false_hits, 0) AS hit_precision,
       true_hits / nullif(true_hits + missed, 0) AS hit_recall
FROM counts
