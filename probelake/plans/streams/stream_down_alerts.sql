SELECT target, seq, 'down' AS kind, effective_ts AS alert_ts, start_seq, 3::BIGINT AS fails
FROM probes JOIN outages USING (target, run_id)
QUALIFY row_number() OVER (PARTITION BY target, run_id ORDER BY seq) = 3
UNION ALL
SELECT target, end_seq, 'up', end_ts, start_seq, fails FROM outages WHERE NOT is_open
