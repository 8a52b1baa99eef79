-- Share of offered calls answered within threshold per day and LOB.
WITH d AS (
    SELECT row_date, lob, CAST(SUM(acceptable) AS BIGINT) AS acceptable, CAST(SUM(offered) AS BIGINT) AS offered
    FROM vq_call_fact GROUP BY row_date, lob
)
SELECT row_date, lob, acceptable, offered,
       CASE WHEN offered IS NULL OR offered = 0 THEN NULL ELSE CAST(acceptable AS DOUBLE) / offered END AS service_level
FROM d
