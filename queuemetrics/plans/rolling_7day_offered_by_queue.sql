-- Offered per queue-day and over the seven calendar days ending that day.
WITH d AS (
    SELECT vq_name, row_date, CAST(SUM(offered) AS BIGINT) AS offered_day
    FROM vq_call_fact GROUP BY 1, 2
)
SELECT a.vq_name, a.row_date, a.offered_day,
       (SELECT CAST(SUM(b.offered_day) AS BIGINT) FROM d b
        WHERE b.vq_name = a.vq_name AND b.row_date BETWEEN a.row_date - 6 AND a.row_date) AS offered_7d
FROM d a
