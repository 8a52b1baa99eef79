-- Queues whose distinct dimension versions share days.
WITH v AS (
    SELECT DISTINCT vq_name, level_1, level_2, level_3, level_4, row_effective_dt, row_expiration_dt, included_in_executive_reporting
    FROM queue_attributes
    WHERE row_effective_dt IS NOT NULL AND row_expiration_dt IS NOT NULL AND row_effective_dt <= row_expiration_dt
),
vid AS (SELECT row_number() OVER () AS id, * FROM v),
pairs AS (
    SELECT a.id, a.vq_name, greatest(a.row_effective_dt, b.row_effective_dt) AS shared_from
    FROM vid a JOIN vid b
      ON a.vq_name = b.vq_name AND a.id <> b.id
     AND a.row_effective_dt <= b.row_expiration_dt AND b.row_effective_dt <= a.row_expiration_dt
)
SELECT vq_name, COUNT(DISTINCT id) AS versions, MIN(shared_from) AS first_overlap_day
FROM pairs GROUP BY vq_name
