-- Abandoned-time and abandoned-after-threshold measures per rollup row.
WITH r AS (
    SELECT row_date, lob, vq_name, ent_client, ent_clienttype, ent_tfntype, ent_toaddress,
       cagtfn_ent_client, ent_consortium, ent_contactconstituenttype, ent_function,
       ent_language, ent_programcd, ent_subfunction, orx_cagaccount, orx_cagcarrier,
       orx_caggroup, interaction_type_code, interaction_type_sk, ent_offshorerestrictflag,
       media_name, group_combination_key, interaction_subtype_code, ent_sector,
       cagtfn_ent_marketsegment,
           CAST(SUM(abandoned_time) AS BIGINT) AS abandoned_time,
           CAST(SUM(abn_svl) AS BIGINT) AS abn_svl,
           CAST(SUM(abn_10) AS BIGINT) AS abn_10,
           CAST(SUM(abn_above_5) AS BIGINT) AS abn_above_5,
           CAST(SUM(abandoned_invite_time) AS BIGINT) AS abandoned_invite_time,
           MAX(max_abandoned_time) AS max_abandoned_time
    FROM queue_interval
    WHERE row_date BETWEEN DATE '2020-01-01' AND DATE '2022-07-03'
    GROUP BY row_date, lob, vq_name, ent_client, ent_clienttype, ent_tfntype, ent_toaddress,
       cagtfn_ent_client, ent_consortium, ent_contactconstituenttype, ent_function,
       ent_language, ent_programcd, ent_subfunction, orx_cagaccount, orx_cagcarrier,
       orx_caggroup, interaction_type_code, interaction_type_sk, ent_offshorerestrictflag,
       media_name, group_combination_key, interaction_subtype_code, ent_sector,
       cagtfn_ent_marketsegment
)
SELECT row_date, lob, vq_name, ent_client, ent_clienttype, ent_tfntype, ent_toaddress,
       cagtfn_ent_client, ent_consortium, ent_contactconstituenttype, ent_function,
       ent_language, ent_programcd, ent_subfunction, orx_cagaccount, orx_cagcarrier,
       orx_caggroup, interaction_type_code, interaction_type_sk, ent_offshorerestrictflag,
       media_name, group_combination_key, interaction_subtype_code, ent_sector,
       cagtfn_ent_marketsegment,
       abandoned_time AS abntime,
       abn_svl AS slvlabns,
       abn_10 AS abnafter10sec,
       abn_above_5 AS abn_after_5sec,
       max_abandoned_time,
       abandoned_invite_time,
       CAST(NULL AS BIGINT) AS abnafter20sec,
       CAST(NULL AS BIGINT) AS abnafter30sec,
       CAST(NULL AS BIGINT) AS maxinqueue
FROM r
