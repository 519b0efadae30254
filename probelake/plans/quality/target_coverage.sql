WITH sightings AS (
    SELECT target, 'inventory' AS source FROM probe_targets
    UNION ALL SELECT target, 'log' FROM probe_log
    UNION ALL SELECT target, 'feed' FROM first_copies
    UNION ALL SELECT target, 'file' FROM file_texts WHERE target IS NOT NULL
)
SELECT target, bool_or(source = 'inventory') AS is_listed, count(*) FILTER (source = 'log') AS stored_lines,
       count(*) FILTER (source = 'feed') AS feed_messages, count(*) FILTER (source = 'file') AS files,
       CASE WHEN NOT is_listed THEN 'unlisted' WHEN count(*) = 1 THEN 'unmonitored'
            WHEN feed_messages = 0 THEN 'silent' ELSE 'live' END AS state
FROM sightings
GROUP BY target
