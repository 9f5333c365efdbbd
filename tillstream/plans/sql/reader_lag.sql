WITH positions AS (
    SELECT reader, topic, msg_partition, first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS next_offset
    FROM reader_offsets GROUP BY ALL
),
places AS (
    SELECT reader, topic, msg_partition FROM positions
    UNION
    SELECT reader, topic, m.msg_partition FROM positions JOIN messages m USING (topic)
)
SELECT reader, topic, msg_partition, next_offset, max(msg_offset) + 1 AS end_offset,
       count(msg_offset) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS unread,
       min(msg_time) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_unread
FROM places LEFT JOIN positions USING (reader, topic, msg_partition) LEFT JOIN messages USING (topic, msg_partition)
GROUP BY ALL
