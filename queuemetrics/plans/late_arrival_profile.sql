-- How late interval rows reached the mart, per day.
SELECT row_date,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE loaded_at > interval_start + INTERVAL 24 HOUR) AS late_rows,
       MAX(epoch_us(loaded_at) - epoch_us(interval_start)) / 3600000000.0 AS max_delay_hours,
       MAX(loaded_at) AS last_loaded_at
FROM queue_interval
WHERE row_date IS NOT NULL
GROUP BY row_date
