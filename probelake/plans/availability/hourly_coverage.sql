WITH timed AS (SELECT *, date_trunc('hour', line_time) AS hour_start FROM probes WHERE line_time IS NOT NULL),
calendar AS (
    SELECT target, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM timed
    GROUP BY target
)
SELECT target, hour_start, count(seq) AS probes, count(*) FILTER (is_success) AS ok, count(*) FILTER (is_failure) AS lost,
       least(count(seq) / 3600 * 100, 100) AS coverage_pct, ok / nullif(ok + lost, 0) * 100 AS availability_pct
FROM calendar LEFT JOIN timed USING (target, hour_start)
GROUP BY target, hour_start
