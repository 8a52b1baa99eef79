-- Five queues with most abandoned calls per Monday-start week; ties at the cut-off kept.
WITH w AS (
    SELECT CAST(row_date - CAST((isodow(row_date) - 1) AS INTEGER) AS DATE) AS week_start, vq_name,
           CAST(SUM(abncalls) AS BIGINT) AS abncalls
    FROM vq_call_fact GROUP BY 1, 2
    HAVING SUM(abncalls) > 0
),
r AS (
    SELECT a.*, CAST(1 + (SELECT COUNT(*) FROM w b WHERE b.week_start = a.week_start AND b.abncalls > a.abncalls) AS INTEGER) AS rank
    FROM w a
)
SELECT * FROM r WHERE rank <= 5
