-- Weekly offered calls per LOB against the same LOB's previous week.
WITH w AS (
    SELECT lob, CAST(row_date - CAST((isodow(row_date) - 1) AS INTEGER) AS DATE) AS week_start,
           CAST(SUM(offered) AS BIGINT) AS offered
    FROM vq_call_fact GROUP BY 1, 2
)
SELECT a.lob, a.week_start, a.offered, p.offered AS previous,
       CASE WHEN p.offered IS NULL OR p.offered = 0 OR a.offered IS NULL THEN NULL
            ELSE CAST(a.offered - p.offered AS DOUBLE) / p.offered END AS change_ratio
FROM w a
LEFT JOIN w p ON a.lob IS NOT DISTINCT FROM p.lob AND p.week_start = a.week_start - 7
