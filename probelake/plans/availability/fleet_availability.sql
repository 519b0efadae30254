WITH listed AS (
    SELECT coalesce(provider, 'unknown') AS provider, coalesce(site, 'unknown') AS site, ok, lost,
           (SELECT count(*) FROM outages WHERE outages.target = totals.target) AS outages,
           target IN (SELECT target FROM outages WHERE is_open) AS is_down
    FROM totals LEFT JOIN probe_targets USING (target)
), levels AS (
    SELECT 'site' AS level, * FROM listed
    UNION ALL SELECT 'provider', * REPLACE ('all' AS site) FROM listed
    UNION ALL SELECT 'fleet', * REPLACE ('all' AS provider, 'all' AS site) FROM listed
)
SELECT level, provider, site, count(*) AS targets, sum(ok)::BIGINT AS ok, sum(lost)::BIGINT AS lost,
       sum(outages)::BIGINT AS outages, count(*) FILTER (is_down) AS targets_down,
       sum(ok) / sum(ok + lost) * 100 AS availability_pct
FROM levels
GROUP BY ALL
