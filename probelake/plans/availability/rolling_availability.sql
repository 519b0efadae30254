SELECT today.target, today.day,
       (sum(past.ok) FILTER (today.day - past.day < 7))::BIGINT AS ok_7d,
       (sum(past.lost) FILTER (today.day - past.day < 7))::BIGINT AS lost_7d,
       ok_7d / (ok_7d + lost_7d) * 100 AS availability_pct,
       sum(past.ok) FILTER (today.day - past.day >= 7)
       / sum(past.ok + past.lost) FILTER (today.day - past.day >= 7) * 100 AS previous_pct
FROM days today JOIN days past ON today.target = past.target AND today.day - past.day BETWEEN 0 AND 13
GROUP BY today.target, today.day
