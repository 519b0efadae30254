SELECT target, seq, status, run_id,
       count(*) FILTER (is_failure) OVER (PARTITION BY target, run_id ORDER BY seq) AS fails_so_far
FROM lines
