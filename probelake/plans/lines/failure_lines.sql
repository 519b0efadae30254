SELECT target, seq, reason, icmp_seq, line FROM lines WHERE is_failure
