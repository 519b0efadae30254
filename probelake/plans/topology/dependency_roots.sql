WITH RECURSIVE walks AS (
    SELECT target, target AS reached, upstream, 0::BIGINT AS depth FROM probe_targets
    UNION ALL
    SELECT walks.target, above.target, above.upstream, depth + 1
    FROM walks JOIN probe_targets above ON above.target = walks.upstream
    WHERE depth < (SELECT count(*) FROM probe_targets)
), ends AS (
    SELECT target, if(upstream IS NULL, 'rooted', 'dangling') AS state, reached, depth
    FROM walks
    WHERE upstream IS NULL OR upstream NOT IN (SELECT target FROM probe_targets)
)
SELECT target, coalesce(state, 'loop') AS state, reached AS root, depth FROM probe_targets LEFT JOIN ends USING (target)
