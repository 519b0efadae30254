SELECT target, start_seq, fails, coalesce(start_ts[:13], 'unknown') AS hour, coalesce(start_ts[:10], 'unknown') AS day
FROM outages
