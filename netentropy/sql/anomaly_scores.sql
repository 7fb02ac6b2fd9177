-- Coordinates and distance from the origin of every closed bucket.
WITH RECURSIVE closed AS (
  WITH packets_keyed AS (
    SELECT * FROM packets
  ), p AS (
    SELECT bucket, bytes, src_ip, dst_ip, src_port, dst_port,
           coalesce(src_ip = '10.20.0.5', false) AS is_out,
           CAST((bytes // 100 + 1) * 100 AS VARCHAR) AS size_class
    FROM packets_keyed
    WHERE bucket < (SELECT max(bucket) FROM packets_keyed)
  ), f AS (
    SELECT bucket, 'out_size' AS feature, size_class AS value FROM p WHERE is_out
    UNION ALL SELECT bucket, 'in_size' AS feature, size_class AS value FROM p WHERE NOT is_out
    UNION ALL SELECT bucket, 'in_src_ip' AS feature, src_ip AS value FROM p WHERE NOT is_out
    UNION ALL SELECT bucket, 'in_src_port' AS feature, src_port AS value FROM p WHERE NOT is_out
    UNION ALL SELECT bucket, 'in_dst_port' AS feature, dst_port AS value FROM p WHERE NOT is_out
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
         coalesce(max(h.h) FILTER (WHERE h.feature = 'out_size'), 0.0) AS out_size,
         coalesce(max(h.h) FILTER (WHERE h.feature = 'in_size'), 0.0) AS in_size,
         coalesce(max(h.h) FILTER (WHERE h.feature = 'in_src_ip'), 0.0) AS in_src_ip,
         coalesce(max(h.h) FILTER (WHERE h.feature = 'in_src_port'), 0.0) AS in_src_port,
         coalesce(max(h.h) FILTER (WHERE h.feature = 'in_dst_port'), 0.0) AS in_dst_port
  FROM v LEFT JOIN h USING (bucket)
  GROUP BY v.bucket, v.bytes, v.packets, v.out_packets, v.in_packets
  )
  SELECT bucket, bytes, packets, out_size, in_size, in_src_ip, in_src_port, in_dst_port FROM prof
), cov AS (
  SELECT count(*) AS n, [covar_samp(out_size, out_size), covar_samp(out_size, in_size), covar_samp(out_size, in_src_ip), covar_samp(out_size, in_src_port), covar_samp(out_size, in_dst_port), covar_samp(in_size, out_size), covar_samp(in_size, in_size), covar_samp(in_size, in_src_ip), covar_samp(in_size, in_src_port), covar_samp(in_size, in_dst_port), covar_samp(in_src_ip, out_size), covar_samp(in_src_ip, in_size), covar_samp(in_src_ip, in_src_ip), covar_samp(in_src_ip, in_src_port), covar_samp(in_src_ip, in_dst_port), covar_samp(in_src_port, out_size), covar_samp(in_src_port, in_size), covar_samp(in_src_port, in_src_ip), covar_samp(in_src_port, in_src_port), covar_samp(in_src_port, in_dst_port), covar_samp(in_dst_port, out_size), covar_samp(in_dst_port, in_size), covar_samp(in_dst_port, in_src_ip), covar_samp(in_dst_port, in_src_port), covar_samp(in_dst_port, in_dst_port)] AS c
  FROM closed 
  HAVING count(*) >= 2 AND covar_samp(out_size, out_size) + covar_samp(in_size, in_size)
         + covar_samp(in_src_ip, in_src_ip) + covar_samp(in_src_port, in_src_port)
         + covar_samp(in_dst_port, in_dst_port) > 0
), it1(step, m) AS (
  SELECT 0, c FROM cov
  UNION ALL
  SELECT step + 1, list_transform(sq, lambda x: x / (sq[1] + sq[7] + sq[13] + sq[19] + sq[25]))
  FROM (
    SELECT step, list_transform(range(25), lambda i: list_sum(list_transform(range(5),
             lambda t: m[(i // 5) * 5 + t + 1] * m[t * 5 + (i % 5) + 1]))) AS sq
    FROM it1 WHERE step < 40
  ) squared
), comp1_col AS (
  SELECT cov.c AS c,
         list_position([m[1], m[7], m[13], m[19], m[25]], list_max([m[1], m[7], m[13], m[19], m[25]])) AS j,
         m
  FROM it1 JOIN cov ON TRUE
  WHERE step = 40
), comp1_raw AS (
  SELECT *, list_transform(range(5), lambda t: m[t * 5 + j] / sqrt(m[(j - 1) * 5 + j])) AS u FROM comp1_col
), comp1 AS (
  SELECT *, list_transform(u, lambda x: x * sign(u[list_position(list_transform(u, lambda y: abs(y)),
                                                          list_max(list_transform(u, lambda y: abs(y))))])) AS v
  FROM comp1_raw
), comp1_val AS (
  SELECT *, list_sum(list_transform(range(25), lambda i: v[i // 5 + 1] * c[i + 1] * v[i % 5 + 1])) AS lambda_
  FROM comp1
), deflated AS (
  SELECT list_transform(range(25), lambda i: c[i + 1] - lambda_ * v[i // 5 + 1] * v[i % 5 + 1]) AS c2
  FROM comp1_val
), it2(step, m) AS (
  SELECT 0, c2 FROM deflated
  UNION ALL
  SELECT step + 1, list_transform(sq, lambda x: x / (sq[1] + sq[7] + sq[13] + sq[19] + sq[25]))
  FROM (
    SELECT step, list_transform(range(25), lambda i: list_sum(list_transform(range(5),
             lambda t: m[(i // 5) * 5 + t + 1] * m[t * 5 + (i % 5) + 1]))) AS sq
    FROM it2 WHERE step < 40
  ) squared
), comp2_col AS (
  SELECT deflated.c2 AS c,
         list_position([m[1], m[7], m[13], m[19], m[25]], list_max([m[1], m[7], m[13], m[19], m[25]])) AS j,
         m
  FROM it2 JOIN deflated ON TRUE
  WHERE step = 40
), comp2_raw AS (
  SELECT *, list_transform(range(5), lambda t: m[t * 5 + j] / sqrt(m[(j - 1) * 5 + j])) AS u FROM comp2_col
), comp2 AS (
  SELECT *, list_transform(u, lambda x: x * sign(u[list_position(list_transform(u, lambda y: abs(y)),
                                                          list_max(list_transform(u, lambda y: abs(y))))])) AS v
  FROM comp2_raw
), comp2_val AS (
  SELECT *, list_sum(list_transform(range(25), lambda i: v[i // 5 + 1] * c[i + 1] * v[i % 5 + 1])) AS lambda_
  FROM comp2
), loadings AS (
  SELECT c1.v AS v1, c1.lambda_ AS l1, c2.v AS v2, c2.lambda_ AS l2
  FROM comp1_val c1 JOIN comp2_val c2 ON TRUE
), scored AS (
  SELECT closed.*, closed.out_size * loadings.v1[1] + closed.in_size * loadings.v1[2] + closed.in_src_ip * loadings.v1[3] + closed.in_src_port * loadings.v1[4] + closed.in_dst_port * loadings.v1[5] AS pca_d1, closed.out_size * loadings.v2[1] + closed.in_size * loadings.v2[2] + closed.in_src_ip * loadings.v2[3] + closed.in_src_port * loadings.v2[4] + closed.in_dst_port * loadings.v2[5] AS pca_d2,
         sqrt((closed.out_size * loadings.v1[1] + closed.in_size * loadings.v1[2] + closed.in_src_ip * loadings.v1[3] + closed.in_src_port * loadings.v1[4] + closed.in_dst_port * loadings.v1[5]) ** 2 + (closed.out_size * loadings.v2[1] + closed.in_size * loadings.v2[2] + closed.in_src_ip * loadings.v2[3] + closed.in_src_port * loadings.v2[4] + closed.in_dst_port * loadings.v2[5]) ** 2) AS score
  FROM closed JOIN loadings ON TRUE
)
SELECT bucket, pca_d1, pca_d2, score FROM scored
