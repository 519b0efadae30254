SELECT target, ok, lost, ok / (ok + lost) * 100 AS availability_pct, lost AS downtime_seconds FROM totals
