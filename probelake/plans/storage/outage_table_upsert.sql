-- log: extended_log
WITH stored AS (
    SELECT target, run_id, count(*) FILTER (is_failure AND NOT is_new) AS old_fails, bool_or(is_new) AS has_new_probe
    FROM probes
    GROUP BY ALL
)
SELECT target, start_seq, start_ts, end_seq, end_ts, fails, is_open,
       CASE WHEN old_fails < 3 THEN 'inserted' WHEN has_new_probe THEN 'updated' ELSE 'kept' END AS change
FROM outages JOIN stored USING (target, run_id)
