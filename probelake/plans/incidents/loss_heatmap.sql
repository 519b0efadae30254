SELECT coalesce(provider, 'unknown') AS provider, isodow(line_time)::INT AS weekday, hour(line_time)::INT AS hour_of_day,
       count(*) AS probes, count(*) FILTER (is_failure) AS lost, avg(is_failure::INT) * 100 AS loss_pct,
       count(fails) AS outage_starts
FROM probes
LEFT JOIN probe_targets USING (target)
LEFT JOIN (SELECT target, start_seq AS seq, fails FROM outages) USING (target, seq)
WHERE line_time IS NOT NULL
GROUP BY ALL
