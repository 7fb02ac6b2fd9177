-- Inbound packets and the four inbound entropies per label.
WITH packets_keyed AS (
  SELECT * FROM packets
), p AS (
  SELECT bucket, bytes, src_ip, dst_ip, src_port, dst_port,
         coalesce(src_ip = '10.20.0.5', false) AS is_out,
         CAST((bytes // 100 + 1) * 100 AS VARCHAR) AS size_class
  FROM packets_keyed
), f AS (
  SELECT bucket, 'in_dst_port' AS feature, dst_port AS value FROM p WHERE NOT is_out
  UNION ALL SELECT bucket, 'in_src_ip' AS feature, src_ip AS value FROM p WHERE NOT is_out
  UNION ALL SELECT bucket, 'in_src_port' AS feature, src_port AS value FROM p WHERE NOT is_out
  UNION ALL SELECT bucket, 'in_size' AS feature, size_class AS value FROM p WHERE NOT is_out
), c AS (
  SELECT bucket, feature, value, count(*) AS n FROM f GROUP BY ALL
), t AS (
  SELECT bucket, feature, sum(n) AS total, count(*) AS d FROM c GROUP BY ALL
), h AS (
  SELECT bucket, feature,
         CASE WHEN max(t.d) <= 1 THEN 0.0
              ELSE greatest(-sum((c.n / t.total) * ln(c.n / t.total)), 0.0) END AS h
  FROM c JOIN t USING (bucket, feature)
  GROUP BY bucket, feature
), v AS (
  SELECT bucket, CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS packets,
         count(*) FILTER (WHERE is_out) AS out_packets,
         count(*) FILTER (WHERE NOT is_out) AS in_packets
  FROM p GROUP BY ALL
), prof AS (
SELECT v.bucket, v.bytes, v.packets, v.out_packets, v.in_packets,
       coalesce(max(h.h) FILTER (WHERE h.feature = 'in_dst_port'), 0.0) AS in_dst_port,
       coalesce(max(h.h) FILTER (WHERE h.feature = 'in_src_ip'), 0.0) AS in_src_ip,
       coalesce(max(h.h) FILTER (WHERE h.feature = 'in_src_port'), 0.0) AS in_src_port,
       coalesce(max(h.h) FILTER (WHERE h.feature = 'in_size'), 0.0) AS in_size
FROM v LEFT JOIN h USING (bucket)
GROUP BY v.bucket, v.bytes, v.packets, v.out_packets, v.in_packets
)
SELECT bucket, in_packets, in_dst_port, in_src_ip, in_src_port, in_size FROM prof
