-- The bytesNumTime table: bytes and packets of every closed label.
SELECT bucket AS bytes_time, CAST(sum(bytes) AS BIGINT) AS packet_bytes, count(*) AS packet_number
FROM packets
WHERE bucket < (SELECT max(bucket) FROM packets)
GROUP BY bucket
