-- Transfer queues exempt from the exclusion for a run starting 2020-01-01.
SELECT vq_name AS vq_name_exception
FROM queue_attributes
WHERE vq_name ILIKE '%xfr%'
  AND level_1 ILIKE '%rx%'
  AND row_expiration_dt >= DATE '2020-01-01'
