-- Ten busiest clients per month by offered calls; ties at the cut-off kept.
WITH k AS (
    SELECT CAST(date_trunc('month', row_date) AS DATE) AS month, lower(trim(translate(ent_client, chr(10) || chr(13) || chr(9) || chr(160), ''), ' ')) AS client_key, offered
    FROM vq_call_fact
),
m AS (
    SELECT month, client_key, CAST(SUM(offered) AS BIGINT) AS offered
    FROM k
    WHERE client_key IS NOT NULL AND client_key <> '' AND client_key <> '-'
    GROUP BY 1, 2
    HAVING SUM(offered) IS NOT NULL
),
r AS (
    SELECT a.month, a.client_key, a.offered,
           CAST(1 + (SELECT COUNT(*) FROM m b WHERE b.month = a.month AND b.offered > a.offered) AS INTEGER) AS rank
    FROM m a
)
SELECT * FROM r WHERE rank <= 10
