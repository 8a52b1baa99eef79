-- Average calls entered per ISO weekday and half-hour slot.
WITH r AS (
    SELECT CAST(isodow(row_date) AS INTEGER) AS weekday,
           CAST(hour(interval_start) * 2 + CASE WHEN minute(interval_start) >= 30 THEN 1 ELSE 0 END AS INTEGER) AS slot,
           entered, row_date
    FROM queue_interval WHERE row_date IS NOT NULL
),
days AS (SELECT weekday, COUNT(DISTINCT row_date) AS days FROM r GROUP BY weekday),
load AS (SELECT weekday, slot, CAST(SUM(entered) AS BIGINT) AS entered FROM r GROUP BY 1, 2)
SELECT load.weekday, load.slot, load.entered, days.days, CAST(load.entered AS DOUBLE) / days.days AS avg_entered
FROM load JOIN days USING (weekday)
