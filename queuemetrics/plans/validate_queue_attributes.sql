-- Problems per dimension source record.
WITH ok AS (
    SELECT * FROM queue_attributes
    WHERE row_effective_dt IS NOT NULL AND row_expiration_dt IS NOT NULL AND row_effective_dt <= row_expiration_dt
)
SELECT source_sk, 'null_effective' AS problem FROM queue_attributes WHERE row_effective_dt IS NULL
UNION ALL SELECT source_sk, 'null_expiry' FROM queue_attributes WHERE row_expiration_dt IS NULL
UNION ALL SELECT source_sk, 'reversed' FROM queue_attributes WHERE row_effective_dt > row_expiration_dt
UNION ALL SELECT source_sk, 'null_flag' FROM queue_attributes WHERE included_in_executive_reporting IS NULL
UNION ALL
SELECT a.source_sk, 'overlap' FROM ok a
WHERE EXISTS (
    SELECT 1 FROM ok b
    WHERE b.vq_name = a.vq_name AND b.source_sk <> a.source_sk
      AND b.row_effective_dt <= a.row_expiration_dt AND a.row_effective_dt <= b.row_expiration_dt
      AND (a.level_1 IS DISTINCT FROM b.level_1 OR a.level_2 IS DISTINCT FROM b.level_2
           OR a.level_3 IS DISTINCT FROM b.level_3 OR a.level_4 IS DISTINCT FROM b.level_4
           OR a.included_in_executive_reporting IS DISTINCT FROM b.included_in_executive_reporting))
