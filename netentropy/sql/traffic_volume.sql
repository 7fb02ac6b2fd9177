-- Bytes (64-bit) and packets per time label, both directions together.
SELECT bucket, CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS packets
FROM packets
GROUP BY bucket
