-- The good raw log lines as trimmed text under the archive names.
SELECT regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS packet_time, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS packet_srcip, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS packet_dstip,
       regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS packet_srcport, regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS packet_dstport, regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS packet_tcpflag,
       sz AS packet_bytes
FROM (SELECT *, regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sz FROM (SELECT *, string_split(line, chr(9)) AS f FROM packet_lines) s) k
WHERE len(f) >= 7 AND regexp_full_match(sz, '[+-]?[0-9]+') AND TRY_CAST(sz AS BIGINT) IS NOT NULL
