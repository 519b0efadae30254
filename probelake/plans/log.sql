-- What the lines of the relation "log" mean, and the outages and reports that follow.
matched AS (
    SELECT *,
           nullif(regexp_extract(line, replace('^\[(D{4}-DD-DD DD:DD:DD)\]', 'D', '\p{Nd}'), 1), '') AS ts_text,
           CASE regexp_extract(
               lower(translate(line, chr(304) || chr(305) || chr(383) || chr(8490), 'iisk')),
               'no answer yet|destination host unreachable|network is unreachable|no route to host')
               WHEN 'no answer yet' THEN 'no_answer'
               WHEN 'destination host unreachable' THEN 'host_unreachable'
               WHEN 'network is unreachable' THEN 'network_unreachable'
               WHEN 'no route to host' THEN 'no_route'
           END AS reason,
           regexp_matches(line, '\p{Nd} bytes from') AS is_success,
           try_cast(regexp_extract(line, 'icmp_seq=([0-9]{1,9})(?:[^0-9]|$)', 1) AS INT) AS icmp_seq,
           try_cast(regexp_extract(line, 'ttl=([0-9]{1,9})(?:[^0-9]|$)', 1) AS INT) AS ttl,
           try_cast(regexp_extract(line, 'time=([0-9]{1,9}(?:\.[0-9]{1,9})?) ms', 1) AS DOUBLE) AS rtt_ms,
           contains(line, '(DUP!)') AS is_duplicate
    FROM log
),
classified AS (
    SELECT *,
           reason IS NOT NULL AS is_failure,
           CASE WHEN reason IS NOT NULL THEN 'fail' WHEN is_success THEN 'ok' ELSE 'other' END AS status,
           if(ts_text IS NULL, line, regexp_replace(line[22:], '^ ', '')) AS message,
           last_value(ts_text IGNORE NULLS) OVER (PARTITION BY target ORDER BY seq) AS effective_ts
    FROM matched
),
lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(effective_ts, '[0-9-]{10} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                     AND effective_ts >= '0001' THEN try_cast(effective_ts AS TIMESTAMP) END AS line_time,
           status = 'ok' AND rtt_ms IS NOT NULL AND NOT is_duplicate AS is_sample,
           regexp_replace(replace(message, target, '*'), '[0-9]+', '#', 'g') AS shape,
           count(*) FILTER (status = 'ok') OVER so_far - (status = 'ok')::INT AS run_id,
           count(*) FILTER (line LIKE 'PING %' OR (ts_text IS NOT NULL AND line[22:27] = ' PING ')) OVER so_far AS banners
    FROM classified
    WINDOW so_far AS (PARTITION BY target ORDER BY seq)
),
probes AS (FROM lines WHERE status <> 'other'),
runs AS (
    SELECT target, run_id,
           min(seq) FILTER (is_failure) AS start_seq,
           first(effective_ts ORDER BY seq) AS start_ts,
           first(line_time ORDER BY seq) AS started_at,
           max(seq) FILTER (NOT is_failure) AS end_seq,
           max(effective_ts) FILTER (NOT is_failure) AS end_ts,
           max(line_time) FILTER (NOT is_failure) AS ended_at,
           count(*) FILTER (is_failure) AS fails,
           bool_and(is_failure) AS is_open
    FROM probes
    GROUP BY target, run_id
    HAVING bool_or(is_failure)
),
outages AS (FROM runs WHERE fails >= 3),
spans AS (FROM outages WHERE ended_at > started_at),
totals AS (
    SELECT target, count(*) FILTER (is_success) AS ok, count(*) FILTER (is_failure) AS lost FROM probes GROUP BY target
),
days AS (
    SELECT target, line_time::DATE AS day, count(*) FILTER (is_success) AS ok, count(*) FILTER (is_failure) AS lost
    FROM probes
    WHERE line_time IS NOT NULL
    GROUP BY ALL
),
coinciding AS (
    SELECT a.target AS target_a, b.target AS target_b, a.site, count(*) AS together
    FROM (FROM outages JOIN probe_targets USING (target)) a
    JOIN (FROM outages JOIN probe_targets USING (target)) b ON a.site = b.site AND a.target < b.target
    WHERE abs(epoch(a.started_at) - epoch(b.started_at)) <= 5
    GROUP BY ALL
    HAVING count(*) >= 2
),
thresholds AS (SELECT 3 AS min_fails UNION SELECT min_fails FROM report_requests WHERE min_fails >= 1),
periods AS (
    SELECT target, min_fails, mode, coalesce(start_ts[:size], 'unknown') AS period,
           min(start_seq) AS first_seq, count(*) AS outages, sum(fails)::BIGINT AS total_fails
    FROM runs, thresholds, (VALUES ('hour', 13), ('day', 10)) modes(mode, size)
    WHERE fails >= min_fails
    GROUP BY ALL
),
totals_texts AS (
    SELECT target,
           printf('Total: %.1f%% up (%d ok, %d lost), %s%d:%02d:%02d down', ok / (ok + lost) * 100, ok, lost,
                  CASE lost // 86400 WHEN 0 THEN '' WHEN 1 THEN '1 day, ' ELSE (lost // 86400) || ' days, ' END,
                  lost % 86400 // 3600, lost % 3600 // 60, lost % 60) AS text
    FROM totals
),
reports AS (
    SELECT *, row_number() OVER (PARTITION BY target, min_fails, mode ORDER BY place NULLS LAST) AS line_no
    FROM (
        SELECT target, min_fails, 'detail' AS mode, start_seq AS place,
               coalesce(start_ts, 'None') || ' -> ' || coalesce(end_ts || ' (', '(still down, ')
               || fails || ' packets lost)' AS text
        FROM runs, thresholds
        WHERE fails >= min_fails
        UNION ALL
        SELECT target, min_fails, mode, first_seq,
               printf('%s: %d outage%s, %d packets lost', period, outages, if(outages = 1, '', 's'), total_fails)
               || if(mode = 'hour' AND period <> 'unknown',
                     printf(', %.1f%% up', greatest(3600 - total_fails, 0) / 3600 * 100), '')
        FROM periods
        UNION ALL
        SELECT target, min_fails, mode, NULL, text FROM totals_texts, thresholds, (VALUES ('hour'), ('day')) modes(mode)
    )
)
