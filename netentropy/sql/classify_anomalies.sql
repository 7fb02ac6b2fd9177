-- Unusual minutes of every monitored host, grouped by chains of alike deviations.
WITH RECURSIVE packets_keyed AS (
  SELECT p.* REPLACE (strftime(time_bucket(INTERVAL 1 MINUTE, timezone('UTC', ts)), '%Y-%m-%d %H:%M:%S') AS bucket), c.host_id, regexp_replace(m.address, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS host_address
  FROM packets p JOIN captures c USING (capture_id) JOIN monitored_hosts m USING (host_id)
), p AS (
  SELECT host_id, bucket, bytes, src_ip, dst_ip, src_port, dst_port,
         coalesce(src_ip = host_address, false) AS is_out,
         CAST((bytes // 100 + 1) * 100 AS VARCHAR) AS size_class
  FROM packets_keyed
), f AS (
  SELECT host_id, bucket, 'out_size' AS feature, size_class AS value FROM p WHERE is_out
  UNION ALL SELECT host_id, bucket, 'in_size' AS feature, size_class AS value FROM p WHERE NOT is_out
  UNION ALL SELECT host_id, bucket, 'in_src_ip' AS feature, src_ip AS value FROM p WHERE NOT is_out
  UNION ALL SELECT host_id, bucket, 'in_src_port' AS feature, src_port AS value FROM p WHERE NOT is_out
  UNION ALL SELECT host_id, bucket, 'in_dst_port' AS feature, dst_port AS value FROM p WHERE NOT is_out
), c AS (
  SELECT host_id, bucket, feature, value, count(*) AS n FROM f GROUP BY ALL
), t AS (
  SELECT host_id, bucket, feature, sum(n) AS total, count(*) AS d FROM c GROUP BY ALL
), h AS (
  SELECT host_id, bucket, feature,
         CASE WHEN max(t.d) <= 1 THEN 0.0
              ELSE greatest(-sum((c.n / t.total) * ln(c.n / t.total)), 0.0) END AS h
  FROM c JOIN t USING (host_id, bucket, feature)
  GROUP BY host_id, bucket, feature
), v AS (
  SELECT host_id, bucket, CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS packets,
         count(*) FILTER (WHERE is_out) AS out_packets,
         count(*) FILTER (WHERE NOT is_out) AS in_packets
  FROM p GROUP BY ALL
), prof AS (
SELECT v.host_id, v.bucket, v.bytes, v.packets, v.out_packets, v.in_packets,
       coalesce(max(h.h) FILTER (WHERE h.feature = 'out_size'), 0.0) AS out_size,
       coalesce(max(h.h) FILTER (WHERE h.feature = 'in_size'), 0.0) AS in_size,
       coalesce(max(h.h) FILTER (WHERE h.feature = 'in_src_ip'), 0.0) AS in_src_ip,
       coalesce(max(h.h) FILTER (WHERE h.feature = 'in_src_port'), 0.0) AS in_src_port,
       coalesce(max(h.h) FILTER (WHERE h.feature = 'in_dst_port'), 0.0) AS in_dst_port
FROM v LEFT JOIN h USING (host_id, bucket)
GROUP BY v.host_id, v.bucket, v.bytes, v.packets, v.out_packets, v.in_packets
), closed AS (
  SELECT * FROM prof WHERE bucket < (SELECT max(bucket) FROM prof o WHERE o.host_id = prof.host_id)
), away AS (
  SELECT host_id, bucket,
         out_size - median(out_size) OVER (PARTITION BY host_id) AS out_size,
         in_size - median(in_size) OVER (PARTITION BY host_id) AS in_size,
         in_src_ip - median(in_src_ip) OVER (PARTITION BY host_id) AS in_src_ip,
         in_src_port - median(in_src_port) OVER (PARTITION BY host_id) AS in_src_port,
         in_dst_port - median(in_dst_port) OVER (PARTITION BY host_id) AS in_dst_port
  FROM closed
), far AS (
  SELECT *, sqrt(out_size * out_size + in_size * in_size + in_src_ip * in_src_ip + in_src_port * in_src_port + in_dst_port * in_dst_port) AS distance FROM away
), alerts AS (
  SELECT *, row_number() OVER (ORDER BY bucket, host_id) AS id
  FROM (SELECT *, median(distance) OVER (PARTITION BY host_id) AS usual FROM far)
  WHERE distance > 3 * usual
), alike AS (
  SELECT a.id, b.id AS other FROM alerts a JOIN alerts b
  ON a.out_size * b.out_size + a.in_size * b.in_size + a.in_src_ip * b.in_src_ip + a.in_src_port * b.in_src_port + a.in_dst_port * b.in_dst_port >= 0.8 * a.distance * b.distance
), reached AS (
  SELECT id, id AS first FROM alerts
  UNION
  SELECT alike.other, reached.first FROM reached JOIN alike USING (id)
), families AS (
  SELECT id, min(first) AS family FROM reached GROUP BY id
), kinds AS (
  SELECT family, count(*) AS alerts, row_number() OVER (ORDER BY count(*) DESC, family) AS kind FROM families GROUP BY family
)
SELECT host_id, bucket, CAST(kind AS INTEGER) AS kind, kinds.alerts, distance, out_size, in_size, in_src_ip, in_src_port, in_dst_port
FROM alerts JOIN families USING (id) JOIN kinds USING (family)
