-- Handle times per rollup row, warm consult time included (newer regime).
WITH r AS (
    SELECT row_date, lob, vq_name, ent_client, ent_clienttype, ent_tfntype, ent_toaddress,
       cagtfn_ent_client, ent_consortium, ent_contactconstituenttype, ent_function,
       ent_language, ent_programcd, ent_subfunction, orx_cagaccount, orx_cagcarrier,
       orx_caggroup, interaction_type_code, interaction_type_sk, ent_offshorerestrictflag,
       media_name, group_combination_key, interaction_subtype_code, ent_sector,
       cagtfn_ent_marketsegment,
           CAST(SUM(engage_time) AS BIGINT) AS engage_time,
           CAST(SUM(wrap_time) AS BIGINT) AS wrap_time,
           CAST(SUM(hold_time) AS BIGINT) AS hold_time,
           CAST(SUM(consult_rcv_warm_engage_time) AS BIGINT) AS consult_rcv_warm_engage_time,
           CAST(SUM(consult_rcv_warm_wrap_time) AS BIGINT) AS consult_rcv_warm_wrap_time,
           CAST(SUM(consult_rcv_warm_hold_time) AS BIGINT) AS consult_rcv_warm_hold_time,
           CAST(SUM(accepted) AS BIGINT) AS accepted,
           CAST(SUM(hold) AS BIGINT) AS hold,
           CAST(SUM(transfer_init_agent) AS BIGINT) AS transfer_init_agent,
           CAST(SUM(engagementhandoff) AS BIGINT) AS engagementhandoff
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
       engage_time + consult_rcv_warm_engage_time AS talktime,
       wrap_time + consult_rcv_warm_wrap_time AS acwtime,
       hold_time + consult_rcv_warm_hold_time AS holdtime,
       engage_time + wrap_time + hold_time + consult_rcv_warm_engage_time
           + consult_rcv_warm_wrap_time + consult_rcv_warm_hold_time AS aht_numerator,
       accepted AS aht_denominator,
       hold AS hold_calls,
       transfer_init_agent AS transferred,
       engagementhandoff AS transferred_calc
FROM r
