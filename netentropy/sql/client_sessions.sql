-- Sessions between clients and monitored hosts, parted by more than 60 quiet seconds.
WITH hosted AS (
  SELECT c.host_id, p.ts, p.bytes, p.src_port, p.dst_port,
         regexp_replace(p.src_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS src,
         regexp_replace(p.dst_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dst,
         regexp_replace(m.address, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS host
  FROM packets p JOIN captures c USING (capture_id) JOIN monitored_hosts m USING (host_id)
  WHERE p.src_ip IS NOT NULL
), sides AS (
  SELECT host_id, ts, bytes, src = host AS outbound,
         CASE WHEN src = host THEN dst ELSE src END AS client,
         CASE WHEN src = host THEN src_port ELSE dst_port END AS port
  FROM hosted WHERE src = host OR dst = host
), marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 60000000 THEN 1 ELSE 0 END AS begins
  FROM sides WINDOW w AS (PARTITION BY host_id, client ORDER BY ts)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY host_id, client ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT host_id, client, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) FILTER (WHERE NOT outbound) AS packets_in, count(*) FILTER (WHERE outbound) AS packets_out,
       CAST(coalesce(sum(bytes) FILTER (WHERE NOT outbound), 0) AS BIGINT) AS bytes_in,
       CAST(coalesce(sum(bytes) FILTER (WHERE outbound), 0) AS BIGINT) AS bytes_out,
       count(DISTINCT port) AS host_ports
FROM numbered GROUP BY host_id, client, session
