SELECT target, 'ping-' || target || '.log' AS file_name, row_number() OVER (PARTITION BY target ORDER BY seq) AS line_no,
       regexp_replace(line, '[\r\n]', ' ', 'g') AS line
FROM probe_log
