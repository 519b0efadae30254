SELECT target, granularity, coalesce(start_ts[:size], 'unknown') AS period,
       min(start_seq) AS first_seq, count(*) AS outages, sum(fails)::BIGINT AS total_fails
FROM outages, (VALUES ('hour', 13), ('day', 10)) granularities(granularity, size)
WHERE NOT is_open
GROUP BY ALL
