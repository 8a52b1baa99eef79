-- Busiest half-hour slot per queue by calls entered.
WITH s AS (
    SELECT vq_name, CAST(hour(interval_start) * 2 + CASE WHEN minute(interval_start) >= 30 THEN 1 ELSE 0 END AS INTEGER) AS slot,
           SUM(entered) AS entered
    FROM queue_interval
    WHERE vq_name IS NOT NULL
    GROUP BY 1, 2
),
t AS (SELECT vq_name, SUM(entered) AS total FROM s GROUP BY vq_name HAVING SUM(entered) IS NOT NULL),
best AS (
    SELECT s.vq_name, MIN(s.slot) AS peak_slot
    FROM s JOIN (SELECT vq_name, MAX(entered) AS m FROM s GROUP BY vq_name) mx
      ON s.vq_name = mx.vq_name AND s.entered = mx.m
    GROUP BY s.vq_name
)
SELECT best.vq_name, best.peak_slot, CAST(s.entered AS BIGINT) AS peak_entered, CAST(t.total AS BIGINT) AS total_entered
FROM best JOIN s ON s.vq_name = best.vq_name AND s.slot = best.peak_slot
JOIN t ON t.vq_name = best.vq_name
