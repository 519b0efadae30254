SELECT target, seq, line, is_new FROM extended_log
