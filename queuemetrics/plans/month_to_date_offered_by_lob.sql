-- Month-to-date offered calls per LOB for each day with rows.
WITH d AS (
    SELECT lob, row_date, CAST(SUM(offered) AS BIGINT) AS offered_day
    FROM vq_call_fact GROUP BY 1, 2
)
SELECT a.lob, a.row_date, a.offered_day,
       (SELECT CAST(SUM(b.offered_day) AS BIGINT) FROM d b
        WHERE b.lob IS NOT DISTINCT FROM a.lob
          AND b.row_date BETWEEN CAST(date_trunc('month', a.row_date) AS DATE) AND a.row_date) AS offered_mtd
FROM d a
