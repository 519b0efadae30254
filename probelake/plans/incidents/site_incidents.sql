WITH reached AS (
    SELECT *, max(ended_at) OVER (PARTITION BY site ORDER BY started_at, target, start_seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM spans JOIN probe_targets USING (target)
    WHERE site IS NOT NULL
)
SELECT site, min(started_at) AS started_at, max(ended_at) AS ended_at, count(*) AS outages,
       count(DISTINCT target) AS targets, sum(fails)::BIGINT AS total_fails,
       first(target ORDER BY started_at, target) AS first_target
FROM (SELECT *, sum(if(started_at <= reach, 0, 1)) OVER (PARTITION BY site ORDER BY started_at) AS incident FROM reached)
GROUP BY site, incident
