SELECT topic, msg_time::DATE AS day, msg_partition, count(*) AS messages,
       count(*) - count(msg_key) AS null_keys, count(*) - count(msg_value) AS null_values,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes
FROM messages
GROUP BY ALL
