-- Distinct queue dimension versions (source keys dropped).
SELECT DISTINCT vq_name, level_1, level_2, level_3, level_4,
       row_effective_dt, row_expiration_dt, included_in_executive_reporting
FROM queue_attributes
