-- Every rejected raw log line with its reason.
SELECT line_id, capture_id, line_no,
       CASE WHEN len(f) < 7 THEN 'short' ELSE 'bad_size' END AS reason, line
FROM (SELECT *, regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sz FROM (SELECT *, string_split(line, chr(9)) AS f FROM packet_lines) s) k
WHERE NOT (len(f) >= 7 AND coalesce(regexp_full_match(sz, '[+-]?[0-9]+') AND TRY_CAST(sz AS BIGINT) IS NOT NULL, false))
