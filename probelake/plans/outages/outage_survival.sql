WITH lengths AS (
    SELECT coalesce(provider, 'unknown') AS provider, fails,
           count(*) FILTER (NOT is_open) AS recovered, count(*) FILTER (is_open) AS still_open
    FROM outages LEFT JOIN probe_targets USING (target)
    GROUP BY ALL
), risks AS (
    SELECT provider, fails,
           (sum(recovered + still_open) OVER (PARTITION BY provider ORDER BY fails DESC))::BIGINT AS at_risk,
           recovered, still_open
    FROM lengths
)
SELECT *, product((at_risk - recovered) / at_risk) OVER (PARTITION BY provider ORDER BY fails) AS survival FROM risks
