-- Bytes and packets per label for every capture's host.
SELECT c.host_id, p.bucket, CAST(sum(p.bytes) AS BIGINT) AS bytes, count(*) AS packets
FROM packets p JOIN captures c USING (capture_id)
GROUP BY ALL
