-- The stored volume report without repeated rows, labels trimmed.
SELECT DISTINCT regexp_replace(bytes_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bytes_time, packet_bytes, packet_number
FROM volume_reports
