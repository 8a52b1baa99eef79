-- Client spellings grouped by scrubbed, trimmed, lower-cased key.
WITH rows_numbered AS (
    SELECT row_number() OVER () AS rid, ent_client, cagtfn_ent_client FROM queue_interval
),
vals AS (
    SELECT rid, ent_client AS raw FROM rows_numbered WHERE ent_client IS NOT NULL
    UNION ALL
    SELECT rid, cagtfn_ent_client FROM rows_numbered WHERE cagtfn_ent_client IS NOT NULL
),
keyed AS (
    SELECT rid, raw, lower(trim(translate(raw, chr(10) || chr(13) || chr(9) || chr(160), ''), ' ')) AS client_key FROM vals
)
SELECT client_key, COUNT(DISTINCT raw) AS spellings, COUNT(DISTINCT rid) AS interval_rows
FROM keyed
WHERE client_key <> '' AND client_key <> '-'
GROUP BY client_key
