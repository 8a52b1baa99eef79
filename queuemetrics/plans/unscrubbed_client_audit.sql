-- Fact days holding client names with LF, CR, tab, no-break space or outer spaces.
WITH f AS (
    SELECT row_date,
           (COALESCE(regexp_matches(ent_client, '[\n\r\t\xa0]') OR starts_with(ent_client, ' ') OR ends_with(ent_client, ' '), FALSE)
            OR COALESCE(regexp_matches(or_ent_client, '[\n\r\t\xa0]') OR starts_with(or_ent_client, ' ') OR ends_with(or_ent_client, ' '), FALSE)) AS dirty
    FROM vq_call_fact
)
SELECT row_date, CAST(SUM(CASE WHEN dirty THEN 1 ELSE 0 END) AS BIGINT) AS dirty_rows, COUNT(*) AS total_rows
FROM f
GROUP BY row_date
HAVING SUM(CASE WHEN dirty THEN 1 ELSE 0 END) > 0
