WITH hours AS (
    SELECT *, unnest(range(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR)) AS hour_start FROM spans
), seconds AS (
    SELECT target, start_seq, hour_start,
           unnest(range(greatest(started_at, hour_start), least(ended_at, hour_start + INTERVAL 1 HOUR),
                        INTERVAL 1 SECOND)) AS down_at
    FROM hours
)
SELECT target, hour_start, count(DISTINCT down_at) AS down_seconds, count(DISTINCT start_seq) AS outages
FROM seconds
GROUP BY ALL
