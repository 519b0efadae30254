SELECT target, ok, lost, ok / (ok + lost) * 100 AS availability_pct, text FROM totals JOIN totals_texts USING (target)
