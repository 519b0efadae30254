WITH calls AS (
    SELECT coalesce(target, '8.8.8.8') AS target, coalesce(min_fails, 3) AS min_fails, coarse,
           min(request_id) AS request_id, count(*) AS requests
    FROM report_requests
    WHERE coalesce(logfile, '') = ''
    GROUP BY 1, 2, 3
), judged AS (
    SELECT *, CASE WHEN min_fails < 1 OR coarse NOT IN ('hour', 'day') THEN 'bad_argument'
                   WHEN target IN (SELECT target FROM probe_log) THEN 'done' ELSE 'missing' END AS status
    FROM calls
)
SELECT request_id, coalesce(line_no, 0) AS line_no, c.target, requests, status, text
FROM judged c LEFT JOIN reports r
    ON status = 'done' AND r.target = c.target AND r.min_fails = c.min_fails AND mode = coalesce(coarse, 'detail')
