WITH banded AS (
    SELECT location, is_old, len([cut FOR cut IN [5, 100, 1000, 10000] IF finite > cut]) AS band
    FROM (
        SELECT location, finite, true AS is_old FROM payments
        UNION ALL
        SELECT location, finite, false FROM latest_arrivals
    )
    WHERE finite IS NOT NULL AND location <> ''
),
shares AS (
    SELECT location, count(*) FILTER (is_old) AS old_payments, count(*) FILTER (NOT is_old) AS new_payments,
           (count(*) FILTER (is_old AND band = b) + 1) / (old_payments + 5) AS old_share,
           (count(*) FILTER (NOT is_old AND band = b) + 1) / (new_payments + 5) AS new_share
    FROM (SELECT *, unnest(range(5)) AS b FROM banded)
    GROUP BY location, b
)
SELECT location, old_payments, new_payments, sum((new_share - old_share) * ln(new_share / old_share)) AS psi
FROM shares WHERE old_payments > 0 AND new_payments > 0 GROUP BY ALL
