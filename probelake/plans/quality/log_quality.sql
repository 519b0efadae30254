SELECT target, count(*) AS lines,
       count(*) FILTER (ts_text IS NULL) AS unstamped,
       count(*) FILTER (ts_text IS NOT NULL AND line_time IS NULL) AS bad_stamps,
       count(*) FILTER (regexp_full_match(line, '[ \t]*')) AS blank,
       count(*) FILTER (line = line_before) AS repeated,
       count(*) FILTER (is_failure AND is_success) AS ambiguous,
       count(*) FILTER (status = 'other') AS unrecognized,
       count(*) FILTER (contains(line, chr(0))) AS with_nul,
       max(length(line))::INT AS longest_line
FROM (SELECT *, lag(line) OVER (PARTITION BY target ORDER BY seq) AS line_before FROM lines)
GROUP BY target
