FROM probe_log
WHERE target IN (SELECT coalesce(target, '8.8.8.8') FROM report_requests WHERE coalesce(logfile, '') = '')
