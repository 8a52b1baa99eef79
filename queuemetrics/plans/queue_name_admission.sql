-- Whether each mart queue name passes the transfer / shared-IVR exclusion.
WITH ex AS (
    SELECT DISTINCT vq_name AS n
    FROM queue_attributes
    WHERE vq_name ILIKE '%xfr%' AND level_1 ILIKE '%rx%' AND row_expiration_dt >= DATE '2020-01-01'
),
names AS (SELECT DISTINCT vq_name FROM queue_interval),
f AS (
    SELECT vq_name,
           CASE WHEN vq_name IS NULL THEN NULL
                ELSE NOT (vq_name ILIKE '%xf%' OR vq_name ILIKE '%sharedivr%') END AS passes_pattern,
           COALESCE(vq_name IN (SELECT n FROM ex), FALSE) AS exempt
    FROM names
)
SELECT vq_name, passes_pattern, exempt, COALESCE(passes_pattern, FALSE) OR exempt AS admitted
FROM f
