-- Bytes and packets per UTC minute of event time (minute as a UTC wall-clock timestamp).
SELECT time_bucket(INTERVAL 1 MINUTE, timezone('UTC', ts)) AS minute,
       CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS packets
FROM packets
GROUP BY 1
