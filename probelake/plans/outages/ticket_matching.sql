WITH matches AS (
    SELECT ticket_id, start_seq, fails,
           greatest(0, date_diff('second', noticed, started_at), date_diff('second', ended_at, noticed)) AS distance
    FROM (SELECT *, date_trunc('second', noticed_at) AS noticed FROM trouble_tickets) JOIN spans USING (target)
    WHERE noticed IS NOT NULL AND distance <= 300
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY distance, start_seq) = 1
)
SELECT ticket_id,
       CASE WHEN target IS NULL OR noticed_at IS NULL THEN 'invalid' WHEN distance = 0 THEN 'during'
            WHEN distance > 0 THEN 'near' ELSE 'no_outage' END AS verdict,
       start_seq, fails, distance AS distance_seconds
FROM trouble_tickets LEFT JOIN matches USING (ticket_id)
