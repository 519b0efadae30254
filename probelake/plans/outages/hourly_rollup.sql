SELECT target, period, first_seq, outages, total_fails,
       if(period = 'unknown', NULL, greatest((3600 - total_fails) / 3600 * 100, 0)) AS availability_pct
FROM periods
WHERE min_fails = 3 AND mode = 'hour'
