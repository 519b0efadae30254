WITH merged AS (
    FROM copy_log UNION ALL FROM file_log WHERE target NOT IN (SELECT file_path FROM current_copies)
)
SELECT target AS file_path, seq, merged.line,
       CASE WHEN file_log.line IS NULL THEN 'inserted' WHEN merged.line IS NULL THEN 'deleted'
            WHEN file_log.line <> merged.line THEN 'updated' ELSE 'kept' END AS change
FROM file_log FULL JOIN merged USING (target, seq)
