SELECT hex(msg_key) AS key_hex, count(*) AS messages,
       count(DISTINCT coalesce(hex(msg_value), 'null')) AS distinct_values, count(DISTINCT msg_partition) AS partitions,
       make_timestamp(epoch_us(min(msg_time))) AS first_seen, make_timestamp(epoch_us(max(msg_time))) AS last_seen,
       CASE distinct_values WHEN 1 THEN 'redelivered' WHEN count(*) THEN 'changed' ELSE 'mixed' END AS kind
FROM raw_transactions
WHERE octet_length(msg_key) > 0
GROUP BY msg_key
HAVING count(*) > 1
