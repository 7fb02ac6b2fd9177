-- Outbound and inbound packets per label for every host.
WITH hp AS (
  SELECT p.*, c.host_id, regexp_replace(m.address, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS host_address
  FROM packets p JOIN captures c USING (capture_id) JOIN monitored_hosts m USING (host_id)
)
SELECT host_id, bucket,
       count(*) FILTER (WHERE coalesce(src_ip = host_address, false)) AS out_packets,
       count(*) FILTER (WHERE NOT coalesce(src_ip = host_address, false)) AS in_packets
FROM hp GROUP BY ALL
