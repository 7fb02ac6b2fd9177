-- Typed rows of the good raw log lines.
SELECT line_id, capture_id, line_no, f[1] AS bucket, f[2] AS src_ip, f[3] AS dst_ip,
       f[4] AS src_port, f[5] AS dst_port, f[6] AS tcp_flag, CAST(sz AS BIGINT) AS bytes
FROM (SELECT *, regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sz FROM (SELECT *, string_split(line, chr(9)) AS f FROM packet_lines) s) k
WHERE len(f) >= 7 AND regexp_full_match(sz, '[+-]?[0-9]+') AND TRY_CAST(sz AS BIGINT) IS NOT NULL
