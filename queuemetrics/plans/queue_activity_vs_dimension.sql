-- Mart activity days per queue against its dimension validity.
WITH q AS (
    SELECT vq_name, MIN(row_date) AS first_day, MAX(row_date) AS last_day
    FROM queue_interval WHERE vq_name IS NOT NULL GROUP BY vq_name
),
days AS (SELECT DISTINCT vq_name, row_date FROM queue_interval WHERE vq_name IS NOT NULL AND row_date IS NOT NULL),
unc AS (
    SELECT vq_name, COUNT(*) AS n FROM days
    WHERE NOT EXISTS (
        SELECT 1 FROM queue_attributes a
        WHERE a.vq_name = days.vq_name AND days.row_date BETWEEN a.row_effective_dt AND a.row_expiration_dt)
    GROUP BY vq_name
),
dimc AS (SELECT vq_name, COUNT(*) AS n FROM queue_attributes GROUP BY vq_name)
SELECT q.vq_name, q.first_day, q.last_day, COALESCE(dimc.n, 0) AS dim_rows, COALESCE(unc.n, 0) AS uncovered_days
FROM q LEFT JOIN dimc ON dimc.vq_name = q.vq_name LEFT JOIN unc ON unc.vq_name = q.vq_name
