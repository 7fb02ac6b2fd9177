-- Packets per direction and size class over the whole log.
SELECT CASE WHEN coalesce(src_ip = '10.20.0.5', false) THEN 'out' ELSE 'in' END AS direction,
       CAST((bytes // 100 + 1) * 100 AS BIGINT) AS size_class,
       count(*) AS packets
FROM packets
GROUP BY ALL
