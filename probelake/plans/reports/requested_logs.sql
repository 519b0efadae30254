WITH calls AS (
    SELECT coalesce(logfile <> '', false) AS names_file,
           work_dir || '/' || if(names_file, logfile, 'ping-' || coalesce(target, '8.8.8.8') || '.log') AS file_path
    FROM report_requests
)
SELECT file_path, count(*) FILTER (NOT names_file) AS by_target, count(*) FILTER (names_file) AS by_logfile,
       file_path IN (SELECT file_path FROM log_files) AS is_collected
FROM calls
GROUP BY file_path
