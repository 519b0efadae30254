SELECT target, seq, line, CASE WHEN message IS NULL THEN 'no_text' WHEN line IS NULL THEN 'line_break' END AS reason
FROM first_copies LEFT JOIN feed_log USING (target, seq)
