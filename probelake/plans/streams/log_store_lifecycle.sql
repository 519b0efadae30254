-- log: backfilled_log
WITH cuts AS (
    SELECT target, max(seq) AS cut_seq
    FROM lines
    WHERE status = 'ok' AND ts_text IS NOT NULL AND line_time < (SELECT max(line_time) - INTERVAL 14 DAY FROM lines)
    GROUP BY target
)
SELECT target, origin, origin_seq, line, if(seq < cut_seq, 'archive', 'store') AS place
FROM backfilled_log LEFT JOIN cuts USING (target)
UNION ALL
SELECT target, 'probe_feed', seq, line, 'store' FROM feed_log ANTI JOIN backfill USING (target, seq)
