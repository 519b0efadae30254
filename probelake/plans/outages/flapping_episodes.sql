WITH paced AS (
    SELECT *, date_diff('second', lag(ended_at) OVER (PARTITION BY target ORDER BY start_seq), started_at) AS up_seconds
    FROM outages
), episodes AS (
    SELECT *, sum(if(up_seconds BETWEEN 0 AND 60, 0, 1)) OVER (PARTITION BY target ORDER BY start_seq) AS episode
    FROM paced
)
SELECT target, min(start_seq) AS start_seq, first(start_ts ORDER BY start_seq) AS start_ts,
       last(end_ts ORDER BY start_seq) AS end_ts, last(is_open ORDER BY start_seq) AS is_open,
       count(*) AS outages, sum(fails)::BIGINT AS total_fails
FROM episodes
GROUP BY target, episode
HAVING count(*) >= 3
