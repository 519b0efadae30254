WITH sets AS (
    SELECT target, start_seq, end_seq, fails,
           arg_max(rtt_ms, seq, 30) FILTER (seq < start_seq) AS earlier,
           arg_min(rtt_ms, seq, 30) FILTER (seq >= end_seq) AS later
    FROM outages LEFT JOIN (SELECT target, seq, rtt_ms FROM lines WHERE is_sample) USING (target)
    GROUP BY ALL
)
SELECT target, start_seq, end_seq, fails,
       coalesce(len(earlier), 0) AS samples_before, list_avg(earlier) AS mean_before_ms,
       coalesce(len(later), 0) AS samples_after, list_avg(later) AS mean_after_ms
FROM sets
