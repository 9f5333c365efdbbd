WITH timed AS (
    SELECT *, least(paid_us, epoch_us(logged_at)) AS capped_us FROM arrivals WHERE paid_us IS NOT NULL
),
lateness AS (
    SELECT finite, max(paid_us) OVER earlier // 1000 * 1000 - paid_us AS behind_us,
           max(capped_us) OVER earlier // 1000 * 1000 - capped_us AS capped_behind_us
    FROM timed WINDOW earlier AS (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT seconds * 1000000::BIGINT AS delay_us,
       (SELECT count(*) FROM lateness WHERE behind_us >= seconds * 1000000::BIGINT) AS dropped,
       (SELECT count(*) FROM lateness WHERE behind_us >= seconds * 1000000::BIGINT AND finite > 1000) AS dropped_alerts,
       (SELECT avg(coalesce(behind_us >= seconds * 1000000::BIGINT, false)::INT) FROM lateness) AS share,
       (SELECT count(*) FROM lateness WHERE capped_behind_us >= seconds * 1000000::BIGINT) AS dropped_if_capped
FROM (VALUES (0), (60), (600), (3600), (86400), (604800)) delays(seconds)
