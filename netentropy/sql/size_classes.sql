-- 100-byte size class, integer division truncating toward zero.
SELECT packet_id, bytes, CAST((bytes // 100 + 1) * 100 AS BIGINT) AS size_class
FROM packets
