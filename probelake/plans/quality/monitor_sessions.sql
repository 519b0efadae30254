SELECT target, row_number() OVER (PARTITION BY target ORDER BY banners) AS session_no,
       min(seq) AS first_seq, max(seq) AS last_seq,
       first(effective_ts ORDER BY seq) AS first_ts, last(effective_ts ORDER BY seq) AS last_ts,
       count(*) AS lines, count(*) FILTER (is_success) AS ok, count(*) FILTER (is_failure) AS lost
FROM lines
GROUP BY target, banners
