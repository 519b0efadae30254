-- log: file_log
SELECT target AS file_path, line_no, text FROM reports WHERE min_fails = 3 AND mode = 'day'
