SELECT target, seq, icmp_seq, ttl, rtt_ms, is_duplicate, is_sample FROM lines WHERE is_success
