-- Each rollup row of 2020-01-01..2022-07-03 once per client flag value,
-- with the reported client ('-' shown as 'unassigned').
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
flags(flag) AS (VALUES (0), (1))
SELECT r.*, CAST(flags.flag AS INTEGER) AS use_original_ent_client,
       CASE WHEN flags.flag = 1 THEN CASE WHEN ent_client = '-' THEN 'unassigned' ELSE ent_client END ELSE CASE WHEN cagtfn_ent_client = '-' THEN 'unassigned' ELSE cagtfn_ent_client END END AS ent_client_out,
       CASE WHEN ent_client = '-' THEN 'unassigned' ELSE ent_client END AS or_ent_client,
       CASE WHEN cagtfn_ent_client = '-' THEN 'unassigned' ELSE cagtfn_ent_client END AS cagtfn_ent_client_out
FROM r CROSS JOIN flags
