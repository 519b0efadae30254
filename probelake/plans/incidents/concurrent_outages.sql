WITH listed AS (
    SELECT coalesce(provider, 'unknown') AS provider, target, started_at, ended_at
    FROM spans LEFT JOIN probe_targets USING (target)
), counted AS (
    SELECT provider, changed_at,
           count(DISTINCT target) FILTER (started_at <= changed_at AND changed_at < ended_at) AS targets_down
    FROM (SELECT DISTINCT provider, unnest([started_at, ended_at]) AS changed_at FROM listed) JOIN listed USING (provider)
    GROUP BY provider, changed_at
    QUALIFY targets_down <> lag(targets_down, 1, 0) OVER (PARTITION BY provider ORDER BY changed_at)
)
SELECT *, lead(changed_at) OVER (PARTITION BY provider ORDER BY changed_at) AS next_change_at FROM counted
