-- Function reported for each distinct (queue name, raw function) pair:
-- the first known token in the name minus its last four characters.
WITH p AS (SELECT DISTINCT vq_name, ent_function FROM queue_interval),
h AS (
    SELECT vq_name, ent_function,
           lower(substr(vq_name, 1, greatest(length(vq_name) - 4, 0))) AS t
    FROM p
)
SELECT vq_name, ent_function,
       CASE
               WHEN contains(t, 'pharmhelpdesk') THEN 'pharmhelpdesk'
               WHEN contains(t, 'consultpharm') THEN 'consultpharm'
               WHEN contains(t, 'custsrvc') THEN 'custsrvc'
               WHEN contains(t, 'priorauthmember') THEN 'priorauthmember'
               WHEN contains(t, 'priorauth') THEN 'priorauth'
               WHEN contains(t, 'homedelivery') THEN 'homedelivery'
               WHEN contains(t, 'specialty') THEN 'specialty'
               ELSE ent_function
       END AS ent_function_vq
FROM h
