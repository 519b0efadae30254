SELECT target,
       count(*) FILTER (pair = 'ok ok') AS ok_ok, count(*) FILTER (pair = 'ok fail') AS ok_fail,
       count(*) FILTER (pair = 'fail ok') AS fail_ok, count(*) FILTER (pair = 'fail fail') AS fail_fail,
       ok_fail / nullif(ok_ok + ok_fail, 0) AS drop_prob, fail_ok / nullif(fail_ok + fail_fail, 0) AS recover_prob
FROM (SELECT target, status || ' ' || lead(status) OVER (PARTITION BY target ORDER BY seq) AS pair FROM probes)
GROUP BY target
