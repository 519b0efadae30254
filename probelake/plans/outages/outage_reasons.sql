WITH reasons AS (
    SELECT target, run_id, reason, count(*) AS losses, min(seq) AS first_seq FROM lines WHERE is_failure GROUP BY ALL
)
SELECT target, start_seq, fails,
       max(if(reason = 'no_answer', losses, 0)) AS no_answer,
       max(if(reason = 'host_unreachable', losses, 0)) AS host_unreachable,
       max(if(reason = 'network_unreachable', losses, 0)) AS network_unreachable,
       max(if(reason = 'no_route', losses, 0)) AS no_route,
       first(reason ORDER BY losses DESC, first_seq) AS main_reason
FROM outages JOIN reasons USING (target, run_id)
GROUP BY ALL
