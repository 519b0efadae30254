-- log: feed_log
SELECT target, loss.seq AS loss_seq, reply.seq AS reply_seq, icmp_seq,
       date_diff('second', loss.line_time, reply.line_time) AS delay_seconds
FROM probes loss JOIN probes reply USING (target, icmp_seq)
WHERE loss.reason = 'no_answer' AND reply.status = 'ok' AND reply.seq > loss.seq AND delay_seconds BETWEEN 0 AND 10
