-- Each LOB's share of the month's offered calls.
WITH m AS (
    SELECT CAST(date_trunc('month', row_date) AS DATE) AS month, lob, CAST(SUM(offered) AS BIGINT) AS offered
    FROM vq_call_fact GROUP BY 1, 2
),
t AS (SELECT month, SUM(offered) AS total FROM m GROUP BY month)
SELECT m.month, m.lob, m.offered,
       CASE WHEN t.total IS NULL OR t.total = 0 THEN NULL ELSE CAST(m.offered AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM m JOIN t ON m.month = t.month
