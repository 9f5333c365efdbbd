WITH waits AS (
    SELECT reader, topic, msg_time::DATE AS day, (
        SELECT min(epoch_us(committed_at)) FROM reader_offsets c
        WHERE c.reader = r.reader AND c.topic = m.topic AND c.msg_partition = m.msg_partition
          AND c.next_offset > m.msg_offset
    ) - epoch_us(msg_time) AS wait_us
    FROM messages m JOIN (SELECT DISTINCT reader, topic FROM reader_offsets) r USING (topic)
)
SELECT reader, topic, day, count(*) AS messages, count(*) - count(wait_us) AS never_read,
       avg(wait_us) AS mean_wait_us, max(wait_us) AS max_wait_us
FROM waits GROUP BY ALL
