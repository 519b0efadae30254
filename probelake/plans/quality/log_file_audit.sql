-- log: file_log
WITH counts AS (
    SELECT target AS file_path, count(*) AS all_lines, count(ts_text) AS stamped,
           count(*) FILTER (status <> 'other') AS probe_lines
    FROM lines
    GROUP BY target
)
SELECT file_path, target,
       CASE WHEN body IS NULL THEN 'no_body' WHEN text IS NULL THEN 'bad_encoding' WHEN text = '' THEN 'empty'
            WHEN probe_lines = 0 THEN 'no_probes' ELSE 'ok' END AS status,
       octet_length(body) AS size_bytes,
       if(text = '', 0, all_lines) AS lines, if(text = '', 0, stamped) AS stamped_lines,
       if(text = '', 0, probe_lines) AS probes,
       starts_with(text, chr(65279)) AS has_bom, regexp_matches(text, '[^\r\n]$') AS ends_mid_line
FROM file_texts LEFT JOIN counts USING (file_path)
