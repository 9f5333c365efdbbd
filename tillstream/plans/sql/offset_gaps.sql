SELECT topic, msg_partition, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER w - 1 AS missing, lag(msg_time) OVER w AS time_before, msg_time AS time_after
FROM messages
WINDOW w AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
