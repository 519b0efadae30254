SELECT target, start_seq, start_ts, end_seq, end_ts, fails FROM outages WHERE NOT is_open
