-- Daily rollup of the interval mart for 2020-01-01..2022-07-03:
-- one row per day and combination of the 25 attribute keys.
SELECT row_date, lob, vq_name, ent_client, ent_clienttype, ent_tfntype, ent_toaddress,
       cagtfn_ent_client, ent_consortium, ent_contactconstituenttype, ent_function,
       ent_language, ent_programcd, ent_subfunction, orx_cagaccount, orx_cagcarrier,
       orx_caggroup, interaction_type_code, interaction_type_sk, ent_offshorerestrictflag,
       media_name, group_combination_key, interaction_subtype_code, ent_sector,
       cagtfn_ent_marketsegment,
       CAST(SUM(offered) AS BIGINT) AS offered,
       CAST(SUM(handled) AS BIGINT) AS handled,
       CAST(SUM(abandoned) AS BIGINT) AS abandoned,
       MAX(max_abandoned_time) AS max_abandoned_time,
       CAST(SUM(abandoned_invite) AS BIGINT) AS abandoned_invite,
       CAST(SUM(abandoned_short) AS BIGINT) AS abandoned_short,
       CAST(SUM(entered) AS BIGINT) AS entered,
       CAST(SUM(consult_entered) AS BIGINT) AS consult_entered,
       CAST(SUM(accepted) AS BIGINT) AS accepted,
       CAST(SUM(consult_accepted) AS BIGINT) AS consult_accepted,
       CAST(SUM(consult_abandoned_short) AS BIGINT) AS consult_abandoned_short,
       CAST(SUM(accepted_time) AS BIGINT) AS accepted_time,
       CAST(SUM(ans_0_to_10) AS BIGINT) AS ans_0_to_10,
       CAST(SUM(ans_11_to_20) AS BIGINT) AS ans_11_to_20,
       CAST(SUM(ans_21_to_30) AS BIGINT) AS ans_21_to_30,
       CAST(SUM(ans_31_to_45) AS BIGINT) AS ans_31_to_45,
       CAST(SUM(ans_46_to_60) AS BIGINT) AS ans_46_to_60,
       CAST(SUM(ans_61_to_90) AS BIGINT) AS ans_61_to_90,
       CAST(SUM(ans_181_to_360) AS BIGINT) AS ans_181_to_360,
       CAST(SUM(ans_360_and_above) AS BIGINT) AS ans_360_and_above,
       CAST(SUM(accepted_thr) AS BIGINT) AS accepted_thr,
       CAST(SUM(transfer_init_agent) AS BIGINT) AS transfer_init_agent,
       CAST(SUM(abandoned_time) AS BIGINT) AS abandoned_time,
       CAST(SUM(abn_svl) AS BIGINT) AS abn_svl,
       CAST(SUM(abn_10) AS BIGINT) AS abn_10,
       MAX(max_accepted_time) AS max_accepted_time,
       CAST(SUM(engage_time) AS BIGINT) AS engage_time,
       CAST(SUM(hold_time) AS BIGINT) AS hold_time,
       CAST(SUM(wrap_time) AS BIGINT) AS wrap_time,
       CAST(SUM(consult_rcv_warm_engage_time) AS BIGINT) AS consult_rcv_warm_engage_time,
       CAST(SUM(consult_rcv_warm_wrap_time) AS BIGINT) AS consult_rcv_warm_wrap_time,
       CAST(SUM(consult_rcv_warm_hold_time) AS BIGINT) AS consult_rcv_warm_hold_time,
       CAST(SUM(consult_abandoned) AS BIGINT) AS consult_abandoned,
       CAST(SUM(consult_abandoned_invite) AS BIGINT) AS consult_abandoned_invite,
       CAST(SUM(hold) AS BIGINT) AS hold,
       CAST(SUM(abn_above_5) AS BIGINT) AS abn_above_5,
       CAST(SUM(ans_300) AS BIGINT) AS ans_300,
       CAST(SUM(engagementhandoff) AS BIGINT) AS transferred_calc,
       CAST(SUM(abandoned_invite_time) AS BIGINT) AS abandoned_invite_time
FROM queue_interval
WHERE row_date BETWEEN DATE '2020-01-01' AND DATE '2022-07-03'
GROUP BY row_date, lob, vq_name, ent_client, ent_clienttype, ent_tfntype, ent_toaddress,
       cagtfn_ent_client, ent_consortium, ent_contactconstituenttype, ent_function,
       ent_language, ent_programcd, ent_subfunction, orx_cagaccount, orx_cagcarrier,
       orx_caggroup, interaction_type_code, interaction_type_sk, ent_offshorerestrictflag,
       media_name, group_combination_key, interaction_subtype_code, ent_sector,
       cagtfn_ent_marketsegment
