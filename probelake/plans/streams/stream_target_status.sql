-- log: feed_log
SELECT target, CASE WHEN fails >= 3 THEN 'down' WHEN fails >= 1 THEN 'wavering' ELSE 'up' END AS state,
       coalesce(fails, 0) AS fails, max(seq) AS last_seq, arg_max(line_time, seq) AS last_probe_at,
       arg_max(line_time, seq) FILTER (status = 'ok') AS last_ok_at
FROM probes LEFT JOIN (SELECT target, fails FROM runs WHERE is_open) USING (target)
GROUP BY ALL
