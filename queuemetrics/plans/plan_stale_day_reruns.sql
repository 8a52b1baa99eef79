WITH stamps AS (
    SELECT row_date, max(skilldatalastupdatedate) AS stamp FROM vq_call_fact GROUP BY row_date
),
days AS (
    SELECT m.row_date,
           bool_and(s.row_date IS NULL) AS missing,
           count(*) FILTER (WHERE CAST(m.loaded_at AS DATE) > s.stamp) AS late
    FROM queue_interval m LEFT JOIN stamps s ON m.row_date = s.row_date
    WHERE m.row_date IS NOT NULL
    GROUP BY m.row_date
),
stale AS (
    SELECT *, lag(row_date) OVER (ORDER BY row_date) AS before FROM days WHERE missing OR late > 0
),
opened AS (
    SELECT *, sum(CASE WHEN before = row_date - 1 AND row_date <> DATE '2020-01-01' THEN 0 ELSE 1 END)
                  OVER (ORDER BY row_date) AS stretch
    FROM stale
)
SELECT min(row_date) AS start_date, max(row_date) AS end_date,
       CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS missing_days, CAST(sum(late) AS BIGINT) AS late_rows
FROM opened GROUP BY stretch
