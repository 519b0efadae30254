WITH RECURSIVE reaches AS (
    SELECT target AS dependent, upstream AS reached FROM probe_targets
    UNION
    SELECT dependent, upstream FROM reaches JOIN probe_targets ON target = reached
)
SELECT own.target, count(dependent) AS dependents, count(*) FILTER (behind.upstream = own.target) AS direct_dependents,
       count(DISTINCT behind.site) AS dependent_sites, coalesce(sum(lost), 0)::BIGINT AS dependent_lost
FROM probe_targets own
LEFT JOIN reaches ON reached = own.target AND dependent <> own.target
LEFT JOIN probe_targets behind ON behind.target = dependent
LEFT JOIN totals ON totals.target = dependent
GROUP BY own.target
