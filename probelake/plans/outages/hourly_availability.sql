SELECT target, period, greatest((3600 - total_fails) / 3600 * 100, 0) AS availability_pct
FROM periods
WHERE min_fails = 3 AND mode = 'hour' AND period <> 'unknown'
