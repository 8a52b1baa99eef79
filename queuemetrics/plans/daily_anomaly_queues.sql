-- Queue-days far (over 3 population deviations) from the trailing 28-day norm.
WITH d AS (
    SELECT vq_name, row_date, COALESCE(CAST(SUM(offered) AS BIGINT), 0) AS x
    FROM vq_call_fact GROUP BY 1, 2
),
first_day AS (SELECT vq_name, MIN(row_date) AS f FROM d GROUP BY vq_name),
candidates AS (
    SELECT d.* FROM d JOIN first_day USING (vq_name) WHERE d.row_date - first_day.f >= 28
),
history AS (
    SELECT c.vq_name, c.row_date, c.x,
           CAST(COALESCE(SUM(h.x), 0) AS HUGEINT) AS s1,
           CAST(COALESCE(SUM(h.x * h.x), 0) AS HUGEINT) AS s2
    FROM candidates c
    LEFT JOIN d h ON h.vq_name = c.vq_name AND h.row_date >= c.row_date - 28 AND h.row_date < c.row_date
    GROUP BY c.vq_name, c.row_date, c.x
),
stats AS (
    SELECT vq_name, row_date, x,
           CAST(s1 AS DOUBLE) / 28.0 AS mean,
           sqrt(CAST(28 * s2 - s1 * s1 AS DOUBLE)) / 28.0 AS sd
    FROM history
)
SELECT vq_name, row_date, x AS offered, mean, sd, (x - mean) / sd AS z
FROM stats
WHERE sd > 0 AND abs(x - mean) > 3 * sd
