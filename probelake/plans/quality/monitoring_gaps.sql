SELECT *, date_diff('second', from_time, to_time) AS jump_seconds, if(jump_seconds < 0, 'backwards', 'gap') AS kind
FROM (
    SELECT target, seq, lag(seq) OVER log_order AS previous_seq, lag(line_time) OVER log_order AS from_time,
           line_time AS to_time
    FROM lines
    WHERE ts_text IS NOT NULL AND line_time IS NOT NULL
    WINDOW log_order AS (PARTITION BY target ORDER BY seq)
)
WHERE jump_seconds NOT BETWEEN 0 AND 60
