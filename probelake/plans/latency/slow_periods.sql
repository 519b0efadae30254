WITH medians AS (
    SELECT target, list(rtt_ms ORDER BY rtt_ms)[(count(*) + 1) // 2] AS median_ms FROM lines WHERE is_sample GROUP BY target
), samples AS (
    SELECT *, count(*) FILTER (rtt_ms <= 2 * median_ms) OVER (PARTITION BY target ORDER BY seq) AS quick_so_far
    FROM lines JOIN medians USING (target)
    WHERE is_sample
)
SELECT target, min(seq) AS first_seq, max(seq) AS last_seq, first(effective_ts ORDER BY seq) AS first_ts,
       count(*) AS samples, max(rtt_ms) AS peak_ms, median_ms
FROM samples
WHERE rtt_ms > 2 * median_ms
GROUP BY target, quick_so_far, median_ms
HAVING count(*) >= 3
