SELECT target, line_no, text FROM reports WHERE min_fails = 3 AND mode = 'hour'
