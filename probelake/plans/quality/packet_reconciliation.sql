WITH numbered AS (
    SELECT *, lag(icmp_seq) OVER (PARTITION BY target, banners ORDER BY seq) - icmp_seq > 32768 AS wraps
    FROM probes
    WHERE icmp_seq IS NOT NULL
), packets AS (
    SELECT target, count(*) FILTER (is_failure) AS losses, count(*) FILTER (NOT is_failure) AS replies
    FROM (SELECT *, count(*) FILTER (wraps) OVER (PARTITION BY target, banners ORDER BY seq) AS lap FROM numbered)
    GROUP BY target, banners, lap, icmp_seq
), unnumbered AS (
    SELECT target, count(*) FILTER (is_failure AND icmp_seq IS NULL) AS unnumbered_losses FROM probes GROUP BY target
)
SELECT target, count(*) FILTER (losses = 0) AS answered, count(*) FILTER (replies = 0) AS never_answered,
       count(*) FILTER (losses > 0 AND replies > 0) AS answered_late,
       sum(greatest(losses - 1, 0))::BIGINT AS extra_loss_lines,
       sum(greatest(replies - 1, 0))::BIGINT AS extra_reply_lines, unnumbered_losses
FROM unnumbered LEFT JOIN packets USING (target)
GROUP BY ALL
