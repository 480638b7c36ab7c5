SELECT file_path, line_no, CAST(regexp_extract(file_path, '--([0-9]{2})/', 1) AS INTEGER) AS hr, raw
FROM archive_lines
WHERE regexp_full_match(file_path, 'sensordata/sound/2025-03-10--(0[6-9]|1[0-3])/[^./][^/]*')
