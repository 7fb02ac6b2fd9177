-- Packets per label, feature and exact value (null is a value).
WITH p AS (
  SELECT bucket, src_ip, dst_ip, src_port, dst_port,
         coalesce(src_ip = '10.20.0.5', false) AS is_out,
         CAST((bytes // 100 + 1) * 100 AS VARCHAR) AS size_class
  FROM packets
), f AS (
  SELECT bucket, 'out_dst_port' AS feature, dst_port AS value FROM p WHERE is_out
  UNION ALL SELECT bucket, 'out_dst_ip', dst_ip FROM p WHERE is_out
  UNION ALL SELECT bucket, 'out_src_port', src_port FROM p WHERE is_out
  UNION ALL SELECT bucket, 'out_size', size_class FROM p WHERE is_out
  UNION ALL SELECT bucket, 'in_dst_port', dst_port FROM p WHERE NOT is_out
  UNION ALL SELECT bucket, 'in_src_ip', src_ip FROM p WHERE NOT is_out
  UNION ALL SELECT bucket, 'in_src_port', src_port FROM p WHERE NOT is_out
  UNION ALL SELECT bucket, 'in_size', size_class FROM p WHERE NOT is_out
)
SELECT bucket, feature, value, count(*) AS n FROM f GROUP BY ALL
