-- Every distinct constituent value of the mart and its readable name.
WITH v AS (SELECT DISTINCT ent_contactconstituenttype FROM queue_interval),
u AS (SELECT ent_contactconstituenttype, CASE WHEN ent_contactconstituenttype IS NULL OR ent_contactconstituenttype = '' OR ent_contactconstituenttype = '-' THEN 'unknown' ELSE ent_contactconstituenttype END AS ux FROM v)
SELECT ent_contactconstituenttype,
       CASE lower(ux)
               WHEN 'ph' THEN 'pharmacy' WHEN 'pharmacist' THEN 'pharmacy' WHEN 'rx' THEN 'pharmacy'
               WHEN 'mm' THEN 'member' WHEN 'pb' THEN 'platinum broker' WHEN 'pv' THEN 'provider'
               WHEN 'en' THEN 'enrollee' WHEN 'ms' THEN 'manager/supervisor' WHEN 'ba' THEN 'administrator'
               WHEN 'na' THEN 'unknown/other' WHEN 'ep' THEN 'employee' WHEN 'rp' THEN 'representative'
               WHEN 'nm' THEN 'notamember' WHEN 'fc' THEN 'facility/ancillary' WHEN 'hs' THEN 'hospital'
               ELSE ux END AS decoded
FROM u
