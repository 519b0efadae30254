-- log: feed_log
SELECT target, time::DATE AS day, count(*) FILTER (is_success) AS ok, count(*) FILTER (is_failure) AS lost,
       count(DISTINCT received_at::DATE) AS loads, max(received_at::DATE) AS last_load
FROM probes JOIN first_copies USING (target, seq)
GROUP BY ALL
