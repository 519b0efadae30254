SELECT day, (row_number() OVER (PARTITION BY day ORDER BY lost DESC, target))::INT AS position, target, ok, lost,
       lost / sum(lost) OVER (PARTITION BY day) * 100 AS share_pct
FROM days
WHERE lost > 0
QUALIFY position <= 10
