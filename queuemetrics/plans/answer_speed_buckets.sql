-- Cumulative answered-within counts per rollup row.
WITH r AS (
    SELECT row_date, lob, vq_name, ent_client, ent_clienttype, ent_tfntype, ent_toaddress,
       cagtfn_ent_client, ent_consortium, ent_contactconstituenttype, ent_function,
       ent_language, ent_programcd, ent_subfunction, orx_cagaccount, orx_cagcarrier,
       orx_caggroup, interaction_type_code, interaction_type_sk, ent_offshorerestrictflag,
       media_name, group_combination_key, interaction_subtype_code, ent_sector,
       cagtfn_ent_marketsegment,
           CAST(SUM(accepted_time) AS BIGINT) AS accepted_time,
           CAST(SUM(ans_0_to_10) AS BIGINT) AS ans_0_to_10,
           CAST(SUM(ans_11_to_20) AS BIGINT) AS ans_11_to_20,
           CAST(SUM(ans_21_to_30) AS BIGINT) AS ans_21_to_30,
           CAST(SUM(ans_31_to_45) AS BIGINT) AS ans_31_to_45,
           CAST(SUM(ans_46_to_60) AS BIGINT) AS ans_46_to_60,
           CAST(SUM(ans_61_to_90) AS BIGINT) AS ans_61_to_90,
           CAST(SUM(accepted_thr) AS BIGINT) AS accepted_thr,
           CAST(SUM(ans_181_to_360) AS BIGINT) AS ans_181_to_360,
           CAST(SUM(ans_360_and_above) AS BIGINT) AS ans_360_and_above,
           CAST(SUM(ans_300) AS BIGINT) AS ans_300,
           MAX(max_accepted_time) AS max_accepted_time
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
       accepted_time AS answerspeed,
       ans_0_to_10 AS ans_within_10sec,
       CAST(NULL AS BIGINT) AS ans_within_15sec,
       ans_0_to_10 + ans_11_to_20 AS ans_within_20sec,
       CAST(NULL AS BIGINT) AS ans_within_25sec,
       ans_0_to_10 + ans_11_to_20 + ans_21_to_30 AS ans_within_30sec,
       CAST(NULL AS BIGINT) AS ans_within_35sec,
       CAST(NULL AS BIGINT) AS ans_within_40sec,
       CAST(NULL AS BIGINT) AS ans_within_45sec,
       CAST(NULL AS BIGINT) AS ans_within_50sec,
       CAST(NULL AS BIGINT) AS ans_within_55sec,
       ans_0_to_10 + ans_11_to_20 + ans_21_to_30 + ans_31_to_45 + ans_46_to_60 AS ans_within_60sec,
       ans_0_to_10 + ans_11_to_20 + ans_21_to_30 + ans_31_to_45 + ans_46_to_60 + ans_61_to_90 AS ans_within_90sec,
       accepted_thr AS acceptable,
       ans_181_to_360 + ans_360_and_above AS ans_after_3mins,
       ans_300 AS ans_before_300sec,
       max_accepted_time AS maxocwtime
FROM r
