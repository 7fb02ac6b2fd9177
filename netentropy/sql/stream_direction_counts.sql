-- Outbound and inbound packets of every one-second window that closes ten minutes before the last event.
SELECT bucket,
       count(*) FILTER (WHERE coalesce(src_ip = '10.20.0.5', false)) AS out_packets,
       count(*) FILTER (WHERE NOT coalesce(src_ip = '10.20.0.5', false)) AS in_packets
FROM (SELECT * REPLACE (strftime(time_bucket(INTERVAL 1 SECOND, timezone('UTC', ts)), '%Y-%m-%d %H:%M:%S') AS bucket)
  FROM (SELECT * FROM packets) src
  WHERE time_bucket(INTERVAL 1 SECOND, timezone('UTC', ts)) + INTERVAL 1 SECOND
        <= (SELECT max(timezone('UTC', ts)) FROM packets) - INTERVAL 10 MINUTE) w
GROUP BY bucket
