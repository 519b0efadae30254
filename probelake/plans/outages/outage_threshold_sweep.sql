SELECT target, min_fails,
       count(*) FILTER (fails >= min_fails) AS outages,
       coalesce(sum(fails) FILTER (fails >= min_fails), 0)::BIGINT AS total_fails,
       total_fails / sum(fails) * 100 AS covered_pct
FROM (SELECT DISTINCT target FROM log) LEFT JOIN runs USING (target), unnest([1, 2, 3, 5, 10, 30, 60]) sweep(min_fails)
GROUP BY target, min_fails
