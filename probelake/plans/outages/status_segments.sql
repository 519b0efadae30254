WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY target ORDER BY seq)
              - row_number() OVER (PARTITION BY target, status ORDER BY seq) AS island
    FROM probes
), segments AS (
    SELECT target, min(seq) AS first_seq, max(seq) AS last_seq, status, count(*) AS probes,
           first(effective_ts ORDER BY seq) AS from_ts
    FROM islands
    GROUP BY target, status, island
)
SELECT *, lead(from_ts) OVER log_order AS to_ts, lead(first_seq) OVER log_order IS NULL AS is_current
FROM segments
WINDOW log_order AS (PARTITION BY target ORDER BY first_seq)
