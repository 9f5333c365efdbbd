WITH partitions AS (
    SELECT topic, msg_partition, count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
    FROM messages GROUP BY ALL
),
top_keys AS (
    SELECT topic, msg_partition, hex(msg_key) AS top_key_hex, count(*) AS uses
    FROM messages WHERE octet_length(msg_key) > 0
    GROUP BY topic, msg_partition, top_key_hex
    QUALIFY row_number() OVER (PARTITION BY topic, msg_partition ORDER BY uses DESC, top_key_hex) = 1
)
SELECT topic, msg_partition, messages, value_bytes, messages / avg(messages) OVER (PARTITION BY topic) AS "load",
       top_key_hex, uses / messages AS top_key_share
FROM partitions LEFT JOIN top_keys USING (topic, msg_partition)
