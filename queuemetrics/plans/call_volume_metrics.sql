-- Offered, handled and abandoned counts per rollup row (newer formulas).
WITH r AS (
    SELECT row_date, lob, vq_name, ent_client, ent_clienttype, ent_tfntype, ent_toaddress,
       cagtfn_ent_client, ent_consortium, ent_contactconstituenttype, ent_function,
       ent_language, ent_programcd, ent_subfunction, orx_cagaccount, orx_cagcarrier,
       orx_caggroup, interaction_type_code, interaction_type_sk, ent_offshorerestrictflag,
       media_name, group_combination_key, interaction_subtype_code, ent_sector,
       cagtfn_ent_marketsegment,
           CAST(SUM(accepted) AS BIGINT) AS accepted,
           CAST(SUM(abandoned) AS BIGINT) AS abandoned,
           CAST(SUM(abandoned_invite) AS BIGINT) AS abandoned_invite,
           CAST(SUM(consult_accepted) AS BIGINT) AS consult_accepted,
           CAST(SUM(consult_abandoned) AS BIGINT) AS consult_abandoned,
           CAST(SUM(consult_abandoned_invite) AS BIGINT) AS consult_abandoned_invite
    FROM queue_interval
    WHERE row_date BETWEEN DATE '2020-01-01' AND DATE '2022-07-03'
    GROUP BY row_date, lob, vq_name, ent_client, ent_clienttype, ent_tfntype, ent_toaddress,
       cagtfn_ent_client, ent_consortium, ent_contactconstituenttype, ent_function,
       ent_language, ent_programcd, ent_subfunction, orx_cagaccount, orx_cagcarrier,
       orx_caggroup, interaction_type_code, interaction_type_sk, ent_offshorerestrictflag,
       media_name, group_combination_key, interaction_subtype_code, ent_sector,
       cagtfn_ent_marketsegment
),
m AS (
    SELECT *, CASE WHEN row_date >= DATE '2022-07-01' THEN abandoned + abandoned_invite ELSE abandoned END AS abn,
           CASE WHEN row_date >= DATE '2022-07-01' THEN consult_abandoned + consult_abandoned_invite ELSE consult_abandoned END AS consult_abn
    FROM r
)
SELECT row_date, lob, vq_name, ent_client, ent_clienttype, ent_tfntype, ent_toaddress,
       cagtfn_ent_client, ent_consortium, ent_contactconstituenttype, ent_function,
       ent_language, ent_programcd, ent_subfunction, orx_cagaccount, orx_cagcarrier,
       orx_caggroup, interaction_type_code, interaction_type_sk, ent_offshorerestrictflag,
       media_name, group_combination_key, interaction_subtype_code, ent_sector,
       cagtfn_ent_marketsegment,
       accepted + abn AS offered,
       accepted + abn + consult_accepted + consult_abn AS offered_withconsult,
       accepted AS handled,
       abn AS abandoned,
       abn AS abncalls,
       abandoned_invite AS abandoned_wait_ring,
       accepted + abn AS offered_abr_denominator
FROM m
