-- log: file_log
WITH calls AS (
    SELECT request_id, coalesce(min_fails, 3) AS min_fails, coarse, coalesce(coarse, 'detail') AS mode,
           work_dir || '/' || if(logfile <> '', logfile, 'ping-' || coalesce(target, '8.8.8.8') || '.log') AS file_path
    FROM report_requests
), texts AS (
    SELECT target AS file_path, min_fails, mode, string_agg(text || E'\n', '' ORDER BY line_no) AS whole_text
    FROM reports
    GROUP BY ALL
)
SELECT request_id, file_path,
       CASE WHEN min_fails < 1 OR coarse NOT IN ('hour', 'day') THEN 'bad_argument'
            WHEN file_texts.file_path IS NULL THEN 'missing'
            WHEN text IS NULL THEN 'unreadable' ELSE 'done' END AS status,
       if(status = 'done', coalesce(whole_text, ''), NULL) AS report
FROM calls LEFT JOIN file_texts USING (file_path) LEFT JOIN texts USING (file_path, min_fails, mode)
