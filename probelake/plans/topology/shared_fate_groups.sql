WITH RECURSIVE edges AS (
    SELECT target_a AS source, target_b AS linked FROM coinciding UNION ALL SELECT target_b, target_a FROM coinciding
), reaches AS (
    SELECT DISTINCT target, target AS reached FROM log
    UNION
    SELECT target, linked FROM reaches JOIN edges ON source = reached
)
SELECT target, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM edges WHERE source = target) AS links
FROM reaches
GROUP BY target
