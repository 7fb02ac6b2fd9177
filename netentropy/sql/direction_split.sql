-- Direction of every packet row.
SELECT packet_id, bucket,
       CASE WHEN coalesce(src_ip = '10.20.0.5', false) THEN 'out' ELSE 'in' END AS direction
FROM packets
