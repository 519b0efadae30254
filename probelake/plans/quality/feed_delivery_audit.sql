SELECT target, (SELECT count(*) FROM probe_feed WHERE probe_feed.target = firsts.target) AS deliveries,
       count(*) AS messages, max(seq) - min(seq) + 1 - count(*) AS missing,
       count(*) FILTER (line IS NULL) AS rejected, count(*) FILTER (observed_at IS NULL) AS untimed,
       count(*) FILTER (earliest_from_here < received_at) AS out_of_order,
       max(date_diff('microsecond', observed_at, received_at)) / 1e6 AS max_delay_seconds
FROM (
    SELECT *, min(received_at) OVER (PARTITION BY target ORDER BY seq DESC) AS earliest_from_here
    FROM first_copies LEFT JOIN feed_log USING (target, seq)
) firsts
GROUP BY target
