-- Mart rows delivered more than once, all 67 columns compared.
WITH g AS (
    SELECT q.*, COUNT(*) AS copies
    FROM queue_interval q
    GROUP BY ALL
)
SELECT row_date, interval_start, vq_name, loaded_at, copies FROM g WHERE copies > 1
