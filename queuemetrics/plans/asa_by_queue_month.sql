-- Average speed of answer per queue and month.
WITH m AS (
    SELECT vq_name, CAST(date_trunc('month', row_date) AS DATE) AS month,
           CAST(SUM(answerspeed) AS BIGINT) AS answerspeed, CAST(SUM(handled) AS BIGINT) AS handled
    FROM vq_call_fact GROUP BY 1, 2
)
SELECT vq_name, month, answerspeed, handled,
       CASE WHEN handled IS NULL OR handled = 0 THEN NULL ELSE CAST(answerspeed AS DOUBLE) / handled END AS asa_seconds
FROM m
