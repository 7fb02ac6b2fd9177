-- Packets per label for every label below the greatest.
SELECT bucket, count(*) AS packets
FROM packets
WHERE bucket < (SELECT max(bucket) FROM packets)
GROUP BY bucket
