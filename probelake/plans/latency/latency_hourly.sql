WITH samples AS (
    SELECT target, date_trunc('hour', line_time) AS hour_start, rtt_ms,
           abs(rtt_ms - lag(rtt_ms) OVER (PARTITION BY target, hour_start ORDER BY seq)) AS step
    FROM lines
    WHERE is_sample AND line_time IS NOT NULL
)
SELECT target, hour_start, count(*) AS samples, min(rtt_ms) AS min_ms, avg(rtt_ms) AS mean_ms,
       list(rtt_ms ORDER BY rtt_ms)[(50 * count(*) + 99) // 100] AS p50_ms,
       list(rtt_ms ORDER BY rtt_ms)[(95 * count(*) + 99) // 100] AS p95_ms,
       max(rtt_ms) AS max_ms, avg(step) AS jitter_ms
FROM samples
GROUP BY target, hour_start
