WITH judged AS (
    SELECT target, tier, is_success, is_failure,
           EXISTS (FROM maintenance_windows work
                   WHERE work.site = listed.site AND line_time >= starts_at AND line_time < ends_at) AS is_excused
    FROM probes LEFT JOIN probe_targets listed USING (target)
)
SELECT target,
       count(*) FILTER (is_success AND NOT is_excused) AS ok, count(*) FILTER (is_failure AND NOT is_excused) AS lost,
       count(*) FILTER (is_success AND is_excused) AS excused_ok,
       count(*) FILTER (is_failure AND is_excused) AS excused_lost,
       ok / nullif(ok + lost, 0) * 100 AS availability_pct, ok * 100 >= tier * nullif(ok + lost, 0) AS is_met
FROM judged
GROUP BY target, tier
