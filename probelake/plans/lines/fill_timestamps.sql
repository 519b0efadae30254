SELECT target, seq, ts_text, effective_ts, line_time FROM lines
