-- Map from queue versions to LOB buckets, both eras, duplicates removed.
WITH dim AS (
    SELECT DISTINCT vq_name, level_1, level_2, level_3, level_4,
           row_effective_dt, row_expiration_dt, included_in_executive_reporting
    FROM queue_attributes
),
old_era AS (
    SELECT vq_name, level_1 AS business_org_name,
           CASE lower(level_1)
               WHEN 'rx hdp customer service' THEN
                   CASE WHEN level_2 IS NULL THEN NULL
                        WHEN lower(level_2) = 'consulting rx' THEN 'pharmacy consultants'
                        ELSE 'custservc' END
               WHEN 'rx prior authorization' THEN 'prior authorization'
               WHEN 'rx pharmacy help desk' THEN 'pharmacy help desk'
               WHEN 'rx specialty' THEN 'specialty'
           END AS lobbucket,
           level_2, level_3, row_effective_dt AS startdate, row_expiration_dt AS enddate
    FROM dim
    WHERE row_effective_dt < DATE '2020-05-24'
      AND lower(level_1) IN ('rx hdp customer service', 'rx prior authorization',
                             'rx pharmacy help desk', 'rx specialty')
      AND vq_name NOT ILIKE '%assist%'
      AND included_in_executive_reporting = 1
),
new_era AS (
    SELECT vq_name, level_1 AS business_org_name,
           CASE
               WHEN lower(level_1) IN ('rx hdp customer service', 'rx home delivery pharmacy')
                    AND lower(level_2) IN ('assist & consult', 'consulting pharmacist')
                    AND lower(level_3) = 'rph' THEN 'pharmacy consultants'
               WHEN lower(level_1) = 'rx hdp customer service' AND lower(level_2) = 'assist & consult'
                    AND lower(level_3) <> 'rph' THEN 'assist & escalation'
               WHEN lower(level_1) = 'rx hdp customer service' AND lower(level_2) = 'assist & escalation'
                    AND lower(level_3) IN ('assist', 'escalation') THEN 'assist & escalation'
               WHEN lower(level_1) = 'rx hdp customer service' AND lower(level_3) = 'assist & escalation'
                    AND lower(level_4) IN ('assist', 'escalation') THEN 'assist & escalation'
               WHEN lower(level_1) IN ('rx pbm customer service', 'rx pharmacy customer service')
                    AND lower(level_2) = 'assist & escalation'
                    AND lower(level_3) IN ('assist_domestic', 'escalation_domestic') THEN 'assist & escalation'
               WHEN lower(level_1) = 'rx home delivery pharmacy' AND lower(level_3) = 'capital rx'
                    THEN 'home delivery pharmacy'
               WHEN lower(level_1) IN ('rx hdp customer service', 'rx pbm customer service',
                                       'rx pharmacy customer service', 'rx prior auth member',
                                       'rx pbm prior auth member') THEN 'custservc'
               WHEN lower(level_1) IN ('rx pharmacy help desk', 'rx prior authorization', 'rx specialty')
                    THEN substr(lower(level_1), 4)
               WHEN lower(level_1) = 'rx pbm pharmacy help desk' THEN 'pharmacy help desk'
           END AS lobbucket,
           level_2, level_3, row_effective_dt AS startdate, row_expiration_dt AS enddate
    FROM dim
    WHERE row_effective_dt >= DATE '2020-05-24'
      AND lower(level_1) IN ('rx prior authorization', 'rx pbm pharmacy help desk',
                             'rx pharmacy help desk', 'rx specialty', 'rx hdp customer service',
                             'rx pbm customer service', 'rx pharmacy customer service',
                             'rx home delivery pharmacy', 'rx prior auth member',
                             'rx pbm prior auth member')
      AND vq_name NOT ILIKE '%assist%'
      AND included_in_executive_reporting = 1
),
lob_map AS (
    SELECT * FROM old_era
    UNION
    SELECT * FROM new_era
)
SELECT * FROM lob_map
