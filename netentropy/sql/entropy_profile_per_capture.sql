-- The profile of every capture against its host's trimmed address.
WITH packets_keyed AS (
  SELECT p.*, c.host_id, regexp_replace(m.address, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS host_address
  FROM packets p JOIN captures c USING (capture_id) JOIN monitored_hosts m USING (host_id)
), p AS (
  SELECT capture_id, bucket, bytes, src_ip, dst_ip, src_port, dst_port,
         coalesce(src_ip = host_address, false) AS is_out,
         CAST((bytes // 100 + 1) * 100 AS VARCHAR) AS size_class
  FROM packets_keyed
), f AS (
  SELECT capture_id, bucket, 'out_size' AS feature, size_class AS value FROM p WHERE is_out
  UNION ALL SELECT capture_id, bucket, 'in_size' AS feature, size_class AS value FROM p WHERE NOT is_out
  UNION ALL SELECT capture_id, bucket, 'in_src_ip' AS feature, src_ip AS value FROM p WHERE NOT is_out
  UNION ALL SELECT capture_id, bucket, 'in_src_port' AS feature, src_port AS value FROM p WHERE NOT is_out
  UNION ALL SELECT capture_id, bucket, 'in_dst_port' AS feature, dst_port AS value FROM p WHERE NOT is_out
  UNION ALL SELECT capture_id, bucket, 'out_dst_port' AS feature, dst_port AS value FROM p WHERE is_out
  UNION ALL SELECT capture_id, bucket, 'out_dst_ip' AS feature, dst_ip AS value FROM p WHERE is_out
  UNION ALL SELECT capture_id, bucket, 'out_src_port' AS feature, src_port AS value FROM p WHERE is_out
), c AS (
  SELECT capture_id, bucket, feature, value, count(*) AS n FROM f GROUP BY ALL
), t AS (
  SELECT capture_id, bucket, feature, sum(n) AS total, count(*) AS d FROM c GROUP BY ALL
), h AS (
  SELECT capture_id, bucket, feature,
         CASE WHEN max(t.d) <= 1 THEN 0.0
              ELSE greatest(-sum((c.n / t.total) * ln(c.n / t.total)), 0.0) END AS h
  FROM c JOIN t USING (capture_id, bucket, feature)
  GROUP BY capture_id, bucket, feature
), v AS (
  SELECT capture_id, bucket, CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS packets,
         count(*) FILTER (WHERE is_out) AS out_packets,
         count(*) FILTER (WHERE NOT is_out) AS in_packets
  FROM p GROUP BY ALL
), prof AS (
SELECT v.capture_id, v.bucket, v.bytes, v.packets, v.out_packets, v.in_packets,
       coalesce(max(h.h) FILTER (WHERE h.feature = 'out_size'), 0.0) AS out_size,
       coalesce(max(h.h) FILTER (WHERE h.feature = 'in_size'), 0.0) AS in_size,
       coalesce(max(h.h) FILTER (WHERE h.feature = 'in_src_ip'), 0.0) AS in_src_ip,
       coalesce(max(h.h) FILTER (WHERE h.feature = 'in_src_port'), 0.0) AS in_src_port,
       coalesce(max(h.h) FILTER (WHERE h.feature = 'in_dst_port'), 0.0) AS in_dst_port,
       coalesce(max(h.h) FILTER (WHERE h.feature = 'out_dst_port'), 0.0) AS out_dst_port,
       coalesce(max(h.h) FILTER (WHERE h.feature = 'out_dst_ip'), 0.0) AS out_dst_ip,
       coalesce(max(h.h) FILTER (WHERE h.feature = 'out_src_port'), 0.0) AS out_src_port
FROM v LEFT JOIN h USING (capture_id, bucket)
GROUP BY v.capture_id, v.bucket, v.bytes, v.packets, v.out_packets, v.in_packets
)
SELECT capture_id, bucket, bytes, packets, out_size, in_size, in_src_ip, in_src_port, in_dst_port, out_dst_port, out_dst_ip, out_src_port FROM prof
