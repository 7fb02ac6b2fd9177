-- Runs of one label per capture in seq order, with their packets.
SELECT capture_id, min(seq) AS run_start, max(seq) AS run_end, bucket, count(*) AS packets
FROM (
  SELECT *, seq - dense_rank() OVER (PARTITION BY capture_id, bucket ORDER BY seq) AS island
  FROM packets
) r
GROUP BY capture_id, bucket, island
