-- The packet table with every text field trimmed (ts as a UTC wall-clock timestamp).
SELECT packet_id, capture_id, seq, timezone('UTC', ts) AS ts, regexp_replace(bucket, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bucket, regexp_replace(src_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS src_ip,
       regexp_replace(dst_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dst_ip, regexp_replace(src_port, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS src_port, regexp_replace(dst_port, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dst_port,
       regexp_replace(tcp_flag, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tcp_flag, bytes
FROM packets
