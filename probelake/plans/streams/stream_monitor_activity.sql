-- log: feed_log
WITH paced AS (
    SELECT target, line_time,
           date_diff('second', lag(line_time) OVER (PARTITION BY target ORDER BY line_time), line_time) AS gap
    FROM lines
)
SELECT target, min(line_time) AS active_from, max(line_time) AS active_to, count(*) AS messages
FROM (SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY target ORDER BY line_time) AS stretch FROM paced)
GROUP BY target, stretch
