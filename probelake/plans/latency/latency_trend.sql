SELECT target, count(*) AS samples, avg(rtt_ms) AS mean_ms, min(line_time) AS first_at, max(line_time) AS last_at,
       if(first_at = last_at, NULL, regr_slope(rtt_ms, elapsed / 86400)) AS slope_ms_per_day
FROM (
    SELECT *, date_diff('second', min(line_time) OVER (PARTITION BY target), line_time) AS elapsed
    FROM lines
    WHERE is_sample AND line_time IS NOT NULL
)
GROUP BY target
