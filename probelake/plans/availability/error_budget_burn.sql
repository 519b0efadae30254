SELECT *, used_seconds / budget_seconds * 100 AS used_pct, used_seconds > budget_seconds AS is_exhausted
FROM (
    SELECT target, day, lost, (sum(lost) OVER (PARTITION BY target, year(day) ORDER BY day))::BIGINT AS used_seconds,
           ((100 - tier) * 315360)::DECIMAL(12, 3) AS budget_seconds
    FROM days JOIN probe_targets USING (target)
    WHERE tier IS NOT NULL
)
