WITH cuts AS (
    SELECT target, max(seq) AS cut_seq
    FROM lines
    WHERE status = 'ok' AND ts_text IS NOT NULL AND line_time < (SELECT max(line_time) - INTERVAL 14 DAY FROM lines)
    GROUP BY target
)
SELECT target, cut_seq, count(*) FILTER (seq < cut_seq) AS archived_lines, count(*) - archived_lines AS kept_lines,
       count(*) FILTER (seq < cut_seq AND is_success) AS archived_ok,
       count(*) FILTER (seq < cut_seq AND is_failure) AS archived_lost
FROM lines LEFT JOIN cuts USING (target)
GROUP BY target, cut_seq
