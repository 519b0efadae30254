SELECT target, start_seq, start_ts, last_ts, fails
FROM outages JOIN (SELECT target, last(effective_ts ORDER BY seq) AS last_ts FROM lines GROUP BY target) USING (target)
WHERE is_open
