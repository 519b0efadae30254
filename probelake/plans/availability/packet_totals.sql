SELECT target, count(*) FILTER (is_success) AS ok, count(*) FILTER (is_failure) AS lost FROM lines GROUP BY target
