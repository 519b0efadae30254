WITH clean AS (
    SELECT target, count(*) AS probes, count(*) FILTER (status = 'ok') AS replies
    FROM (SELECT *, count(*) FILTER (is_failure) OVER (PARTITION BY target ORDER BY seq) AS losses FROM probes)
    GROUP BY target, losses
), targets AS (
    SELECT target, sum(probes) AS probes, max(replies) AS longest_clean FROM clean GROUP BY target
)
SELECT target, count(fails) AS outages, avg(fails) FILTER (NOT is_open) AS mttr_seconds,
       (probes - sum(fails)) / nullif(count(fails), 0) AS mtbf_seconds,
       coalesce(max(fails), 0) AS longest_outage, longest_clean
FROM targets LEFT JOIN outages USING (target)
GROUP BY target, probes, longest_clean
