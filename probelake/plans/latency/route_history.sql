WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY target ORDER BY seq)
              - row_number() OVER (PARTITION BY target, ttl ORDER BY seq) AS island
    FROM lines
    WHERE is_sample AND ttl IS NOT NULL
), routes AS (
    SELECT target, min(seq) AS first_seq, ttl, first(effective_ts ORDER BY seq) AS valid_from,
           count(*) AS samples, avg(rtt_ms) AS mean_ms
    FROM islands
    GROUP BY target, ttl, island
)
SELECT target, first_seq, ttl, lag(ttl) OVER log_order AS previous_ttl, valid_from,
       lead(valid_from) OVER log_order AS valid_to, lead(ttl) OVER log_order IS NULL AS is_current, samples, mean_ms
FROM routes
WINDOW log_order AS (PARTITION BY target ORDER BY first_seq)
