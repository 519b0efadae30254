-- log: file_log
WITH minutes AS (
    SELECT file_path, file_texts.target, date_trunc('minute', line_time) AS minute, bool_or(is_failure) AS is_down
    FROM probes JOIN file_texts ON probes.target = file_path
    GROUP BY ALL
)
SELECT own.file_path, start_seq, own.target, started_at, count(is_down) AS witnesses,
       count(*) FILTER (is_down) AS witnesses_down,
       CASE WHEN witnesses = 0 THEN 'unwitnessed' WHEN witnesses_down > witnesses / 2 THEN 'target' ELSE 'local' END
       AS verdict
FROM outages
JOIN file_texts own ON outages.target = own.file_path
LEFT JOIN minutes other
    ON other.target = own.target AND other.file_path <> own.file_path AND minute = date_trunc('minute', started_at)
WHERE own.target IS NOT NULL AND started_at IS NOT NULL
GROUP BY own.file_path, start_seq, own.target, started_at
