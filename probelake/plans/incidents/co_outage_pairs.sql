SELECT coinciding.*,
       (SELECT count(started_at) FROM outages WHERE target = target_a) AS outages_a,
       (SELECT count(started_at) FROM outages WHERE target = target_b) AS outages_b,
       EXISTS (FROM probe_targets
               WHERE (target = target_a AND upstream = target_b) OR (target = target_b AND upstream = target_a))
       AS is_declared
FROM coinciding
