-- Average handle time per LOB and month.
WITH m AS (
    SELECT lob, CAST(date_trunc('month', row_date) AS DATE) AS month,
           CAST(SUM(aht_numerator) AS BIGINT) AS aht_numerator, CAST(SUM(aht_denominator) AS BIGINT) AS aht_denominator
    FROM vq_call_fact GROUP BY 1, 2
)
SELECT lob, month, aht_numerator, aht_denominator,
       CASE WHEN aht_denominator IS NULL OR aht_denominator = 0 THEN NULL
            ELSE CAST(aht_numerator AS DOUBLE) / aht_denominator END AS aht_seconds
FROM m
