SELECT (row_number() OVER (ORDER BY fails DESC, target, start_seq))::INT AS position, target,
       coalesce(site, 'unknown') AS site, coalesce(provider, 'unknown') AS provider,
       start_seq, start_ts, end_ts, fails, is_open
FROM outages LEFT JOIN probe_targets USING (target)
QUALIFY position <= 100
