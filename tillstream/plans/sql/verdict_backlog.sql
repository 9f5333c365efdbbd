WITH alerts AS (
    SELECT paid_at::DATE AS raised_on,
           CASE WHEN confirmed_fraud IS NOT NULL THEN greatest(paid_at, reviewed_at)::DATE END AS judged_on
    FROM payments WHERE finite > 1000 AND paid_at IS NOT NULL
)
SELECT day,
       (SELECT count(*) FROM alerts WHERE raised_on = day) AS raised,
       (SELECT count(*) FROM alerts WHERE judged_on = day) AS judged,
       (SELECT count(*) FROM alerts WHERE raised_on <= day AND (judged_on IS NULL OR judged_on > day)) AS "open"
FROM (SELECT raised_on AS day FROM alerts UNION SELECT judged_on FROM alerts WHERE judged_on IS NOT NULL)
