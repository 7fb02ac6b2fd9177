-- Outbound (source exactly the host) and inbound packets per label.
SELECT bucket,
       count(*) FILTER (WHERE coalesce(src_ip = '10.20.0.5', false)) AS out_packets,
       count(*) FILTER (WHERE NOT coalesce(src_ip = '10.20.0.5', false)) AS in_packets
FROM packets
GROUP BY bucket
