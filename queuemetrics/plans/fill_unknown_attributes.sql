-- Cleaned attributes of each rollup row of 2020-01-01..2022-07-03.
WITH r AS (
    SELECT DISTINCT row_date, lob, vq_name, ent_client, ent_clienttype, ent_tfntype, ent_toaddress,
       cagtfn_ent_client, ent_consortium, ent_contactconstituenttype, ent_function,
       ent_language, ent_programcd, ent_subfunction, orx_cagaccount, orx_cagcarrier,
       orx_caggroup, interaction_type_code, interaction_type_sk, ent_offshorerestrictflag,
       media_name, group_combination_key, interaction_subtype_code, ent_sector,
       cagtfn_ent_marketsegment
    FROM queue_interval
    WHERE row_date BETWEEN DATE '2020-01-01' AND DATE '2022-07-03'
),
c AS (
    SELECT *, CASE WHEN ent_contactconstituenttype IS NULL OR ent_contactconstituenttype = '' OR ent_contactconstituenttype = '-' THEN 'unknown' ELSE ent_contactconstituenttype END AS ux,
           CASE WHEN ent_subfunction IS NULL OR ent_subfunction = '' OR ent_subfunction = '-' THEN 'unknown' ELSE ent_subfunction END AS usub
    FROM r
)
SELECT row_date, lob, vq_name, ent_client, ent_clienttype, ent_tfntype, ent_toaddress,
       cagtfn_ent_client, ent_consortium, ent_contactconstituenttype, ent_function,
       ent_language, ent_programcd, ent_subfunction, orx_cagaccount, orx_cagcarrier,
       orx_caggroup, interaction_type_code, interaction_type_sk, ent_offshorerestrictflag,
       media_name, group_combination_key, interaction_subtype_code, ent_sector,
       cagtfn_ent_marketsegment,
       CASE WHEN ent_consortium IS NULL OR ent_consortium = '' OR ent_consortium = '-' THEN 'unknown' ELSE ent_consortium END AS ent_consortium_out,
       CASE WHEN ent_function IS NULL OR ent_function = '' OR ent_function = '-' THEN 'unknown' ELSE ent_function END AS ent_function_out,
       CASE WHEN ent_language IS NULL OR ent_language = '' OR ent_language = '-' THEN 'unknown' ELSE ent_language END AS ent_language_out,
       CASE WHEN ent_programcd IS NULL OR ent_programcd = '' OR ent_programcd = '-' THEN 'unknown' ELSE ent_programcd END AS ent_programcd_out,
       CASE WHEN orx_cagaccount IS NULL OR orx_cagaccount = '' OR orx_cagaccount = '-' THEN 'unknown' ELSE orx_cagaccount END AS orx_cagaccount_out,
       CASE WHEN orx_cagcarrier IS NULL OR orx_cagcarrier = '' OR orx_cagcarrier = '-' THEN 'unknown' ELSE orx_cagcarrier END AS orx_cagcarrier_out,
       CASE WHEN orx_caggroup IS NULL OR orx_caggroup = '' OR orx_caggroup = '-' THEN 'unknown' ELSE orx_caggroup END AS orx_caggroup_out,
       CASE lower(ux)
               WHEN 'ph' THEN 'pharmacy' WHEN 'pharmacist' THEN 'pharmacy' WHEN 'rx' THEN 'pharmacy'
               WHEN 'mm' THEN 'member' WHEN 'pb' THEN 'platinum broker' WHEN 'pv' THEN 'provider'
               WHEN 'en' THEN 'enrollee' WHEN 'ms' THEN 'manager/supervisor' WHEN 'ba' THEN 'administrator'
               WHEN 'na' THEN 'unknown/other' WHEN 'ep' THEN 'employee' WHEN 'rp' THEN 'representative'
               WHEN 'nm' THEN 'notamember' WHEN 'fc' THEN 'facility/ancillary' WHEN 'hs' THEN 'hospital'
               ELSE ux END AS ent_contactconstituenttype_out,
       CASE WHEN lower(usub) = 'benefitseligibility' THEN 'benefitsandeligibility' ELSE usub END AS ent_subfunction_out,
       CASE WHEN cagtfn_ent_marketsegment IS NULL OR cagtfn_ent_marketsegment = '' OR cagtfn_ent_marketsegment = '-' THEN 'unknown' ELSE cagtfn_ent_marketsegment END AS ent_marketsegment
FROM c
