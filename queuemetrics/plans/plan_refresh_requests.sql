-- Validation, run order and formula regime of each refresh request.
WITH f AS (
    SELECT request_id, requested_at, start_date,
           COALESCE(start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date, FALSE) AS accepted
    FROM refresh_requests
)
SELECT request_id, accepted,
       CASE WHEN accepted THEN CAST((SELECT COUNT(*) FROM f b WHERE b.accepted
            AND (b.requested_at < f.requested_at OR (b.requested_at = f.requested_at AND b.request_id <= f.request_id))) AS INTEGER) END AS run_order,
       CASE WHEN accepted THEN start_date >= DATE '2020-01-01' END AS new_formulas
FROM f
