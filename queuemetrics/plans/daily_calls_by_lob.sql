-- Offered, handled and abandoned calls per day and LOB of the call fact.
SELECT row_date, lob,
       CAST(SUM(offered) AS BIGINT) AS offered,
       CAST(SUM(handled) AS BIGINT) AS handled,
       CAST(SUM(abncalls) AS BIGINT) AS abncalls
FROM vq_call_fact
GROUP BY row_date, lob
