SELECT target, start_seq, start_ts, end_seq, end_ts, fails, is_open, fails >= 3 AS is_outage FROM runs
