SELECT shape, count(*) AS lines, count(DISTINCT target) AS targets FROM lines WHERE status = 'other' GROUP BY shape
