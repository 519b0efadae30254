SELECT provider, date_trunc('minute', line_time) AS minute_start, count(DISTINCT site) AS sites_watched,
       count(DISTINCT site) FILTER (fails IS NOT NULL) AS sites_hit, count(fails) AS outages,
       sites_hit >= 3 AND sites_hit >= sites_watched / 2 AS is_widespread
FROM probes
JOIN probe_targets USING (target)
LEFT JOIN (SELECT target, start_seq AS seq, fails FROM outages) USING (target, seq)
WHERE line_time IS NOT NULL AND site IS NOT NULL AND provider IS NOT NULL
GROUP BY provider, minute_start
HAVING sites_hit > 0
