-- Packets and first/last event time per label (times as UTC wall-clock timestamps).
SELECT bucket, count(*) AS packets, timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts
FROM packets
GROUP BY bucket
