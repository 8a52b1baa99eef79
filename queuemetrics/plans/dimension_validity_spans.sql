-- Continuous validity spans of each queue's dimension versions.
WITH v AS (
    SELECT DISTINCT vq_name, level_1, level_2, level_3, level_4, row_effective_dt, row_expiration_dt, included_in_executive_reporting
    FROM queue_attributes
    WHERE row_effective_dt IS NOT NULL AND row_expiration_dt IS NOT NULL AND row_effective_dt <= row_expiration_dt
),
vid AS (SELECT row_number() OVER () AS id, * FROM v),
days AS (
    SELECT DISTINCT vq_name, CAST(unnest(generate_series(row_effective_dt, least(row_expiration_dt, DATE '2100-12-31'), INTERVAL 1 DAY)) AS DATE) AS d
    FROM v
),
islands AS (
    SELECT vq_name, d, d - CAST(row_number() OVER (PARTITION BY vq_name ORDER BY d) AS INTEGER) AS grp FROM days
),
spans AS (SELECT vq_name, MIN(d) AS span_start, MAX(d) AS span_end FROM islands GROUP BY vq_name, grp)
SELECT s.vq_name, s.span_start,
       CASE WHEN s.span_end = DATE '2100-12-31'
            THEN (SELECT MAX(row_expiration_dt) FROM v WHERE v.vq_name = s.vq_name AND v.row_expiration_dt >= DATE '2100-12-31')
            ELSE s.span_end END AS span_end,
       (SELECT COUNT(*) FROM v WHERE v.vq_name = s.vq_name
          AND v.row_effective_dt <= s.span_end AND v.row_expiration_dt >= s.span_start) AS versions
FROM spans s
