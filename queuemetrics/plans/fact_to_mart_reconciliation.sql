-- Mart accepted calls against fact handled calls per day.
WITH m AS (SELECT row_date, CAST(SUM(accepted) AS BIGINT) AS mart_accepted FROM queue_interval WHERE row_date IS NOT NULL GROUP BY 1),
f AS (SELECT row_date, CAST(SUM(handled) AS BIGINT) AS fact_handled FROM vq_call_fact WHERE row_date IS NOT NULL GROUP BY 1)
SELECT COALESCE(m.row_date, f.row_date) AS row_date, m.mart_accepted, f.fact_handled,
       m.mart_accepted - f.fact_handled AS difference
FROM m FULL OUTER JOIN f ON m.row_date = f.row_date
