-- Rows, queues and freshness stamp per call fact day.
SELECT row_date, COUNT(*) AS rows, COUNT(DISTINCT vq_name) AS queues, MAX(skilldatalastupdatedate) AS stamp
FROM vq_call_fact
GROUP BY row_date
