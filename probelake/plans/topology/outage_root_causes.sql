WITH RECURSIVE parents AS (
    SELECT own.target, own.start_seq, above.target AS parent, above.start_seq AS parent_seq,
           abs(date_diff('second', own.started_at, above.started_at)) AS distance
    FROM outages own
    JOIN probe_targets listed ON listed.target = own.target AND listed.upstream <> own.target
    JOIN outages above ON above.target = listed.upstream
    WHERE distance <= 5
    QUALIFY row_number() OVER (PARTITION BY own.target, own.start_seq ORDER BY distance, parent_seq) = 1
), walks AS (
    SELECT target, start_seq, target AS root_target, start_seq AS root_start_seq, 0::BIGINT AS hops FROM outages
    UNION ALL
    SELECT walks.target, walks.start_seq, parent, parent_seq, hops + 1
    FROM walks JOIN parents ON parents.target = root_target AND parents.start_seq = root_start_seq
    WHERE hops < (SELECT count(*) FROM parents)
), ends AS (
    FROM walks ANTI JOIN parents ON parents.target = root_target AND parents.start_seq = root_start_seq
)
SELECT target, start_seq, root_target, root_start_seq, hops FROM outages LEFT JOIN ends USING (target, start_seq)
