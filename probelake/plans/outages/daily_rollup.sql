SELECT target, period, first_seq, outages, total_fails FROM periods WHERE min_fails = 3 AND mode = 'day'
