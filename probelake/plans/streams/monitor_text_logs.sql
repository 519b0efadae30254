-- log: text_log
SELECT target, 'log' AS output, seq AS line_no, line AS text FROM text_log
UNION ALL
SELECT target, 'echo', row_number() OVER (PARTITION BY target ORDER BY seq), line FROM text_log WHERE is_new
UNION ALL
SELECT target, 'report', line_no, text FROM reports WHERE min_fails = 3 AND mode = 'detail'
