SELECT target, seq, ts_text, if(ts_text IS NULL, NULL, line_time) AS stamped_at FROM lines
