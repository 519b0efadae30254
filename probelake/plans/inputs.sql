-- The feed and the files as logs of (target, seq, line).
first_copies AS (
    SELECT *, date_trunc('second', coalesce(observed_at, received_at)) AS time, rtrim(message, E'\r\n') AS text
    FROM probe_feed
    QUALIFY row_number() OVER (PARTITION BY target, seq ORDER BY received_at) = 1
),
feed_log AS (
    SELECT target, seq, '[' || strftime(time, '%Y-%m-%d %H:%M:%S') || '] ' || text AS line
    FROM first_copies
    WHERE NOT regexp_matches(text, '[\r\n]')
),
extended_log AS (
    SELECT target, seq, line, false AS is_new FROM probe_log
    UNION ALL
    SELECT target, coalesce(last_seq, 0) + row_number() OVER (PARTITION BY target ORDER BY seq), line, true
    FROM feed_log LEFT JOIN (SELECT target, max(seq) AS last_seq FROM probe_log GROUP BY target) USING (target)
),
backfill AS (
    FROM feed_log SEMI JOIN (
        FROM first_copies WHERE received_at < (SELECT min(received_at) + INTERVAL 3 DAY FROM probe_feed)
    ) USING (target, seq)
),
backfilled_log AS (
    SELECT target, seq, line, 'probe_log' AS origin, seq AS origin_seq FROM probe_log
    UNION ALL
    SELECT target, coalesce(last_seq, 0) + row_number() OVER (PARTITION BY target ORDER BY seq), line, 'probe_feed', seq
    FROM backfill LEFT JOIN (SELECT target, max(seq) AS last_seq FROM probe_log GROUP BY target) USING (target)
),
text_log AS (
    SELECT target, row_number() OVER (PARTITION BY target ORDER BY received_at NULLS FIRST, place) AS seq,
           translate(line, E'\r\n', '  ') AS line, received_at IS NOT NULL AS is_new
    FROM (
        SELECT target, seq AS place, line, NULL AS received_at FROM probe_log
        UNION ALL
        SELECT target, seq, line, received_at FROM feed_log JOIN first_copies USING (target, seq)
    )
),
file_texts AS (
    SELECT file_path, body, try(decode(body)) AS text,
           nullif(regexp_extract(string_split(file_path, '/')[-1], '(?s)^ping-(.+)\.log$', 1), '') AS target
    FROM log_files
),
current_copies AS (
    SELECT file_path, copy_id, try(decode(body)) AS text
    FROM log_copies
    WHERE text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY copied_at DESC, copy_id DESC) = 1
),
text_lines AS (
    SELECT source, file_path, generate_subscripts(pieces, 1) AS seq, rtrim(unnest(pieces), E'\r\n') AS line
    FROM (
        SELECT source, file_path, regexp_extract_all(text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS pieces
        FROM (
            SELECT 'file' AS source, file_path, text FROM file_texts
            UNION ALL
            SELECT 'copy', file_path, text FROM current_copies
        )
    )
),
file_log AS (SELECT file_path AS target, seq, line FROM text_lines WHERE source = 'file'),
copy_log AS (SELECT file_path AS target, seq, line FROM text_lines WHERE source = 'copy')
