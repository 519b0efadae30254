SELECT target, seq, line FROM feed_log
