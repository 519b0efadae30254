-- log: feed_log
SELECT coalesce(provider, 'unknown') AS provider, date_trunc('minute', line_time) - to_minutes(age) AS window_start,
       count(*) AS probes, count(*) FILTER (is_failure) AS lost, avg(is_failure::INT) * 100 AS loss_pct
FROM probes LEFT JOIN probe_targets USING (target), range(5) ages(age)
GROUP BY ALL
