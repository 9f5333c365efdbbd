SELECT id, transaction_id, epoch_us(logged_at) - paid_us AS delay_us,
       CASE WHEN delay_us IS NULL THEN 'undated' WHEN delay_us < 0 THEN 'future'
            WHEN delay_us > 3600000000 THEN 'late' ELSE 'on_time' END AS route
FROM arrivals
