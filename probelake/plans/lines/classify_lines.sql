SELECT target, seq, is_failure, is_success, status FROM lines
