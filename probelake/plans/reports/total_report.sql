SELECT target, text FROM totals_texts
