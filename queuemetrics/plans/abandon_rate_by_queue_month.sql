-- Monthly abandonment rate per queue.
WITH m AS (
    SELECT vq_name, CAST(date_trunc('month', row_date) AS DATE) AS month,
           CAST(SUM(abncalls) AS BIGINT) AS abncalls, CAST(SUM(offered) AS BIGINT) AS offered
    FROM vq_call_fact GROUP BY 1, 2
)
SELECT vq_name, month, abncalls, offered,
       CASE WHEN offered IS NULL OR offered = 0 THEN NULL ELSE CAST(abncalls AS DOUBLE) / offered END AS abandon_rate
FROM m
