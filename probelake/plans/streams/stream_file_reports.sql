-- log: copy_log
SELECT file_path, line_no, copy_id, reports.text
FROM reports JOIN current_copies ON target = file_path
WHERE min_fails = 3 AND mode = 'day'
