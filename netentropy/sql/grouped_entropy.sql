-- Natural-log entropy of the source address distribution of each capture (null is a value).
WITH c AS (
  SELECT capture_id, src_ip, count(*) AS n FROM packets GROUP BY ALL
), t AS (
  SELECT capture_id, sum(n) AS total, count(*) AS d FROM c GROUP BY ALL
)
SELECT t.capture_id, CAST(t.total AS BIGINT) AS packets, t.d AS distinct_values,
       CASE WHEN t.d <= 1 THEN 0.0
            ELSE -sum((c.n / t.total) * ln(c.n / t.total)) END AS entropy
FROM c JOIN t USING (capture_id)
GROUP BY t.capture_id, t.total, t.d
