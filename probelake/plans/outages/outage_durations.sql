SELECT target, start_seq, fails, started_at, ended_at,
       date_diff('second', started_at, ended_at) AS elapsed_seconds,
       date_diff('second', lag(ended_at) OVER (PARTITION BY target ORDER BY start_seq), started_at) AS up_seconds,
       coalesce(ended_at > started_at, false) AS has_span
FROM outages
