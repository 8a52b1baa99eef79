-- Exponential smoothing (0.3 new, 0.7 old) of daily offered calls per LOB over every calendar day.
WITH RECURSIVE d AS (
    SELECT lob, row_date, COALESCE(CAST(SUM(offered) AS BIGINT), 0) AS x
    FROM vq_call_fact GROUP BY 1, 2
),
span AS (SELECT lob, MIN(row_date) AS lo, MAX(row_date) AS hi FROM d GROUP BY lob),
days AS (
    SELECT span.lob, CAST(g.day AS DATE) AS row_date, span.lo
    FROM span, LATERAL (SELECT unnest(generate_series(span.lo, span.hi, INTERVAL 1 DAY)) AS day) g
),
series AS (
    SELECT days.lob, days.row_date, days.lo, COALESCE(d.x, 0) AS x
    FROM days LEFT JOIN d ON days.lob IS NOT DISTINCT FROM d.lob AND days.row_date = d.row_date
),
s AS (
    SELECT lob, row_date, x, CAST(x AS DOUBLE) AS smoothed FROM series WHERE row_date = lo
    UNION ALL
    SELECT series.lob, series.row_date, series.x, 0.3 * series.x + 0.7 * s.smoothed
    FROM s JOIN series ON series.lob IS NOT DISTINCT FROM s.lob AND series.row_date = s.row_date + 1
)
SELECT lob, row_date, x AS offered, smoothed FROM s
