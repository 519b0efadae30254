SELECT target, start_seq, start_ts, end_seq, end_ts, fails, is_open FROM outages
