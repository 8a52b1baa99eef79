-- The 62-column call fact a refresh of 2020-01-01..2022-07-03 writes (client flag 1).
WITH dim AS (
    SELECT DISTINCT vq_name, level_1, level_2, level_3, level_4,
           row_effective_dt, row_expiration_dt, included_in_executive_reporting
    FROM queue_attributes
),
old_era AS (
    SELECT vq_name, level_1 AS business_org_name,
           CASE lower(level_1)
               WHEN 'rx hdp customer service' THEN
                   CASE WHEN level_2 IS NULL THEN NULL
                        WHEN lower(level_2) = 'consulting rx' THEN 'pharmacy consultants'
                        ELSE 'custservc' END
               WHEN 'rx prior authorization' THEN 'prior authorization'
               WHEN 'rx pharmacy help desk' THEN 'pharmacy help desk'
               WHEN 'rx specialty' THEN 'specialty'
           END AS lobbucket,
           level_2, level_3, row_effective_dt AS startdate, row_expiration_dt AS enddate
    FROM dim
    WHERE row_effective_dt < DATE '2020-05-24'
      AND lower(level_1) IN ('rx hdp customer service', 'rx prior authorization',
                             'rx pharmacy help desk', 'rx specialty')
      AND vq_name NOT ILIKE '%assist%'
      AND included_in_executive_reporting = 1
),
new_era AS (
    SELECT vq_name, level_1 AS business_org_name,
           CASE
               WHEN lower(level_1) IN ('rx hdp customer service', 'rx home delivery pharmacy')
                    AND lower(level_2) IN ('assist & consult', 'consulting pharmacist')
                    AND lower(level_3) = 'rph' THEN 'pharmacy consultants'
               WHEN lower(level_1) = 'rx hdp customer service' AND lower(level_2) = 'assist & consult'
                    AND lower(level_3) <> 'rph' THEN 'assist & escalation'
               WHEN lower(level_1) = 'rx hdp customer service' AND lower(level_2) = 'assist & escalation'
                    AND lower(level_3) IN ('assist', 'escalation') THEN 'assist & escalation'
               WHEN lower(level_1) = 'rx hdp customer service' AND lower(level_3) = 'assist & escalation'
                    AND lower(level_4) IN ('assist', 'escalation') THEN 'assist & escalation'
               WHEN lower(level_1) IN ('rx pbm customer service', 'rx pharmacy customer service')
                    AND lower(level_2) = 'assist & escalation'
                    AND lower(level_3) IN ('assist_domestic', 'escalation_domestic') THEN 'assist & escalation'
               WHEN lower(level_1) = 'rx home delivery pharmacy' AND lower(level_3) = 'capital rx'
                    THEN 'home delivery pharmacy'
               WHEN lower(level_1) IN ('rx hdp customer service', 'rx pbm customer service',
                                       'rx pharmacy customer service', 'rx prior auth member',
                                       'rx pbm prior auth member') THEN 'custservc'
               WHEN lower(level_1) IN ('rx pharmacy help desk', 'rx prior authorization', 'rx specialty')
                    THEN substr(lower(level_1), 4)
               WHEN lower(level_1) = 'rx pbm pharmacy help desk' THEN 'pharmacy help desk'
           END AS lobbucket,
           level_2, level_3, row_effective_dt AS startdate, row_expiration_dt AS enddate
    FROM dim
    WHERE row_effective_dt >= DATE '2020-05-24'
      AND lower(level_1) IN ('rx prior authorization', 'rx pbm pharmacy help desk',
                             'rx pharmacy help desk', 'rx specialty', 'rx hdp customer service',
                             'rx pbm customer service', 'rx pharmacy customer service',
                             'rx home delivery pharmacy', 'rx prior auth member',
                             'rx pbm prior auth member')
      AND vq_name NOT ILIKE '%assist%'
      AND included_in_executive_reporting = 1
),
lob_map AS (
    SELECT * FROM old_era
    UNION
    SELECT * FROM new_era
),
rollup AS (
    SELECT row_date, lob, vq_name, ent_client, ent_clienttype, ent_tfntype, ent_toaddress,
           cagtfn_ent_client, ent_consortium, ent_contactconstituenttype, ent_function,
           ent_language, ent_programcd, ent_subfunction, orx_cagaccount, orx_cagcarrier,
           orx_caggroup, interaction_type_code, interaction_type_sk, ent_offshorerestrictflag,
           media_name, group_combination_key, interaction_subtype_code, ent_sector,
           cagtfn_ent_marketsegment,
           MAX(max_abandoned_time) AS max_abandoned_time,
           MAX(max_accepted_time) AS max_accepted_time,
           CAST(SUM(engagementhandoff) AS BIGINT) AS transferred_calc,
           CAST(SUM(abandoned) AS BIGINT) AS abandoned,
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
           CAST(SUM(abandoned_invite_time) AS BIGINT) AS abandoned_invite_time
    FROM queue_interval
    WHERE row_date BETWEEN DATE '2020-01-01' AND DATE '2022-07-03'
    GROUP BY row_date, lob, vq_name, ent_client, ent_clienttype, ent_tfntype, ent_toaddress,
           cagtfn_ent_client, ent_consortium, ent_contactconstituenttype, ent_function,
           ent_language, ent_programcd, ent_subfunction, orx_cagaccount, orx_cagcarrier,
           orx_caggroup, interaction_type_code, interaction_type_sk, ent_offshorerestrictflag,
           media_name, group_combination_key, interaction_subtype_code, ent_sector,
           cagtfn_ent_marketsegment
),
labelled AS (
    SELECT r.*, m.lobbucket, DATE '2020-01-01' AS run_start
    FROM rollup r LEFT JOIN lob_map m
      ON r.vq_name = m.vq_name AND r.row_date BETWEEN m.startdate AND m.enddate
),
reportable AS (
    SELECT l.*, CASE WHEN (run_start >= DATE '2020-01-01') THEN accepted + (CASE WHEN row_date >= DATE '2022-07-01' THEN abandoned + abandoned_invite ELSE abandoned END) ELSE entered - abandoned_short END AS offered_calc
    FROM labelled l
    WHERE ((vq_name NOT ILIKE '%xf%' AND vq_name NOT ILIKE '%sharedivr%')
           OR EXISTS (SELECT 1 FROM queue_attributes e
                      WHERE e.vq_name = l.vq_name AND e.vq_name ILIKE '%xfr%' AND e.level_1 ILIKE '%rx%'
                        AND e.row_expiration_dt >= l.run_start))
      AND (CASE WHEN (run_start >= DATE '2020-01-01') THEN accepted + (CASE WHEN row_date >= DATE '2022-07-01' THEN abandoned + abandoned_invite ELSE abandoned END) ELSE entered - abandoned_short END) > 0
),
projected AS (
    SELECT 'vq_call_metrics' AS metrictype,
           row_date,
           CASE WHEN lobbucket = 'custservc' THEN COALESCE(NULLIF(ent_sector, '-'), 'unknown') ELSE lobbucket END AS lob,
           vq_name,
           CASE WHEN ent_client = '-' THEN 'unassigned' ELSE ent_client END AS ent_client,
           CASE WHEN ent_client = '-' THEN 'unassigned' ELSE ent_client END AS or_ent_client,
           CASE WHEN cagtfn_ent_client = '-' THEN 'unassigned' ELSE cagtfn_ent_client END AS cagtfn_ent_client,
           CASE WHEN ent_consortium IS NULL OR ent_consortium = '' OR ent_consortium = '-' THEN 'unknown' ELSE ent_consortium END AS ent_consortium,
           CASE lower(CASE WHEN ent_contactconstituenttype IS NULL OR ent_contactconstituenttype = '' OR ent_contactconstituenttype = '-' THEN 'unknown' ELSE ent_contactconstituenttype END)
               WHEN 'ph' THEN 'pharmacy' WHEN 'pharmacist' THEN 'pharmacy' WHEN 'rx' THEN 'pharmacy'
               WHEN 'mm' THEN 'member' WHEN 'pb' THEN 'platinum broker' WHEN 'pv' THEN 'provider'
               WHEN 'en' THEN 'enrollee' WHEN 'ms' THEN 'manager/supervisor' WHEN 'ba' THEN 'administrator'
               WHEN 'na' THEN 'unknown/other' WHEN 'ep' THEN 'employee' WHEN 'rp' THEN 'representative'
               WHEN 'nm' THEN 'notamember' WHEN 'fc' THEN 'facility/ancillary' WHEN 'hs' THEN 'hospital'
               ELSE CASE WHEN ent_contactconstituenttype IS NULL OR ent_contactconstituenttype = '' OR ent_contactconstituenttype = '-' THEN 'unknown' ELSE ent_contactconstituenttype END END AS ent_contactconstituenttype,
           CASE WHEN ent_function IS NULL OR ent_function = '' OR ent_function = '-' THEN 'unknown' ELSE ent_function END AS ent_function,
           CASE WHEN ent_language IS NULL OR ent_language = '' OR ent_language = '-' THEN 'unknown' ELSE ent_language END AS ent_language,
           CASE WHEN ent_programcd IS NULL OR ent_programcd = '' OR ent_programcd = '-' THEN 'unknown' ELSE ent_programcd END AS ent_programcd,
           CASE WHEN lower(CASE WHEN ent_subfunction IS NULL OR ent_subfunction = '' OR ent_subfunction = '-' THEN 'unknown' ELSE ent_subfunction END) = 'benefitseligibility' THEN 'benefitsandeligibility'
                ELSE CASE WHEN ent_subfunction IS NULL OR ent_subfunction = '' OR ent_subfunction = '-' THEN 'unknown' ELSE ent_subfunction END END AS ent_subfunction,
           CASE WHEN cagtfn_ent_marketsegment IS NULL OR cagtfn_ent_marketsegment = '' OR cagtfn_ent_marketsegment = '-' THEN 'unknown' ELSE cagtfn_ent_marketsegment END AS ent_marketsegment,
           CASE WHEN orx_cagaccount IS NULL OR orx_cagaccount = '' OR orx_cagaccount = '-' THEN 'unknown' ELSE orx_cagaccount END AS orx_cagaccount,
           CASE WHEN orx_cagcarrier IS NULL OR orx_cagcarrier = '' OR orx_cagcarrier = '-' THEN 'unknown' ELSE orx_cagcarrier END AS orx_cagcarrier,
           CASE WHEN orx_caggroup IS NULL OR orx_caggroup = '' OR orx_caggroup = '-' THEN 'unknown' ELSE orx_caggroup END AS orx_caggroup,
           offered_calc AS offered,
           CASE WHEN (run_start >= DATE '2020-01-01') THEN accepted + (CASE WHEN row_date >= DATE '2022-07-01' THEN abandoned + abandoned_invite ELSE abandoned END) + consult_accepted + (CASE WHEN row_date >= DATE '2022-07-01' THEN consult_abandoned + consult_abandoned_invite ELSE consult_abandoned END) ELSE (entered + consult_entered) - (abandoned_short + consult_abandoned_short) END AS offered_withconsult,
           accepted AS handled,
           (CASE WHEN row_date >= DATE '2022-07-01' THEN abandoned + abandoned_invite ELSE abandoned END) AS abandoned,
           abandoned_invite AS abandoned_wait_ring,
           accepted_time AS answerspeed,
           CASE WHEN (run_start >= DATE '2020-01-01') THEN engage_time + consult_rcv_warm_engage_time ELSE engage_time END AS talktime,
           CASE WHEN (run_start >= DATE '2020-01-01') THEN wrap_time + consult_rcv_warm_wrap_time ELSE wrap_time END AS acwtime,
           CASE WHEN (run_start >= DATE '2020-01-01') THEN hold_time + consult_rcv_warm_hold_time ELSE hold_time END AS holdtime,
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
           transfer_init_agent AS transferred,
           (CASE WHEN row_date >= DATE '2022-07-01' THEN abandoned + abandoned_invite ELSE abandoned END) AS abncalls,
           abandoned_time AS abntime,
           abn_svl AS slvlabns,
           abn_10 AS abnafter10sec,
           CAST(NULL AS BIGINT) AS abnafter20sec,
           CAST(NULL AS BIGINT) AS abnafter30sec,
           CAST(NULL AS BIGINT) AS maxinqueue,
           max_accepted_time AS maxocwtime,
           max_abandoned_time,
           (SELECT MAX(row_date) FROM queue_interval) AS skilldatalastupdatedate,
           engage_time + hold_time + wrap_time + consult_rcv_warm_engage_time + consult_rcv_warm_wrap_time
               + consult_rcv_warm_hold_time AS aht_numerator,
           accepted AS aht_denominator,
           hold AS hold_calls,
           ans_181_to_360 + ans_360_and_above AS ans_after_3mins,
           offered_calc AS offered_abr_denominator,
           abn_above_5 AS abn_after_5sec,
           ans_300 AS ans_before_300sec,
           ent_sector,
           CASE
                WHEN contains(lower(substr(vq_name, 1, greatest(length(vq_name) - 4, 0))), 'pharmhelpdesk') THEN 'pharmhelpdesk'
                WHEN contains(lower(substr(vq_name, 1, greatest(length(vq_name) - 4, 0))), 'consultpharm') THEN 'consultpharm'
                WHEN contains(lower(substr(vq_name, 1, greatest(length(vq_name) - 4, 0))), 'custsrvc') THEN 'custsrvc'
                WHEN contains(lower(substr(vq_name, 1, greatest(length(vq_name) - 4, 0))), 'priorauthmember') THEN 'priorauthmember'
                WHEN contains(lower(substr(vq_name, 1, greatest(length(vq_name) - 4, 0))), 'priorauth') THEN 'priorauth'
                WHEN contains(lower(substr(vq_name, 1, greatest(length(vq_name) - 4, 0))), 'homedelivery') THEN 'homedelivery'
                WHEN contains(lower(substr(vq_name, 1, greatest(length(vq_name) - 4, 0))), 'specialty') THEN 'specialty'
                ELSE ent_function END AS ent_function_vq,
           transferred_calc,
           abandoned_invite_time,
           CASE WHEN lobbucket = 'custservc' THEN 'custsrvc' END AS callcenter_segment
    FROM reportable
),
deduped AS (
    SELECT metrictype, row_date, lob,
           min(struct_pack(vq_name := vq_name, ent_client := ent_client, or_ent_client := or_ent_client,
                           cagtfn_ent_client := cagtfn_ent_client, ent_consortium := ent_consortium)) AS spelling,
           ent_contactconstituenttype, ent_function, ent_language, ent_programcd, ent_subfunction, ent_marketsegment,
           orx_cagaccount, orx_cagcarrier, orx_caggroup, offered, offered_withconsult, handled, abandoned,
           abandoned_wait_ring, answerspeed, talktime, acwtime, holdtime, ans_within_10sec, ans_within_15sec,
           ans_within_20sec, ans_within_25sec, ans_within_30sec, ans_within_35sec, ans_within_40sec, ans_within_45sec,
           ans_within_50sec, ans_within_55sec, ans_within_60sec, ans_within_90sec, acceptable, transferred, abncalls,
           abntime, slvlabns, abnafter10sec, abnafter20sec, abnafter30sec, maxinqueue, maxocwtime, max_abandoned_time,
           skilldatalastupdatedate, aht_numerator, aht_denominator, hold_calls, ans_after_3mins,
           offered_abr_denominator, abn_after_5sec, ans_before_300sec, ent_sector, ent_function_vq, transferred_calc,
           abandoned_invite_time, callcenter_segment
    FROM projected
    GROUP BY metrictype, row_date, lob, lower(vq_name), lower(ent_client), lower(or_ent_client),
           lower(cagtfn_ent_client), lower(ent_consortium),
           ent_contactconstituenttype, ent_function, ent_language, ent_programcd, ent_subfunction, ent_marketsegment,
           orx_cagaccount, orx_cagcarrier, orx_caggroup, offered, offered_withconsult, handled, abandoned,
           abandoned_wait_ring, answerspeed, talktime, acwtime, holdtime, ans_within_10sec, ans_within_15sec,
           ans_within_20sec, ans_within_25sec, ans_within_30sec, ans_within_35sec, ans_within_40sec, ans_within_45sec,
           ans_within_50sec, ans_within_55sec, ans_within_60sec, ans_within_90sec, acceptable, transferred, abncalls,
           abntime, slvlabns, abnafter10sec, abnafter20sec, abnafter30sec, maxinqueue, maxocwtime, max_abandoned_time,
           skilldatalastupdatedate, aht_numerator, aht_denominator, hold_calls, ans_after_3mins,
           offered_abr_denominator, abn_after_5sec, ans_before_300sec, ent_sector, ent_function_vq, transferred_calc,
           abandoned_invite_time, callcenter_segment
),
fact AS (
    SELECT metrictype, row_date, lob, spelling.vq_name AS vq_name,
           trim(translate(spelling.ent_client, chr(10) || chr(13) || chr(9) || chr(160), ''), ' ') AS ent_client,
           trim(translate(spelling.or_ent_client, chr(10) || chr(13) || chr(9) || chr(160), ''), ' ') AS or_ent_client,
           spelling.cagtfn_ent_client AS cagtfn_ent_client,
           spelling.ent_consortium AS ent_consortium,
           ent_contactconstituenttype, ent_function, ent_language, ent_programcd, ent_subfunction, ent_marketsegment,
           orx_cagaccount, orx_cagcarrier, orx_caggroup, offered, offered_withconsult, handled, abandoned,
           abandoned_wait_ring, answerspeed, talktime, acwtime, holdtime, ans_within_10sec, ans_within_15sec,
           ans_within_20sec, ans_within_25sec, ans_within_30sec, ans_within_35sec, ans_within_40sec, ans_within_45sec,
           ans_within_50sec, ans_within_55sec, ans_within_60sec, ans_within_90sec, acceptable, transferred, abncalls,
           abntime, slvlabns, abnafter10sec, abnafter20sec, abnafter30sec, maxinqueue, maxocwtime, max_abandoned_time,
           skilldatalastupdatedate, aht_numerator, aht_denominator, hold_calls, ans_after_3mins,
           offered_abr_denominator, abn_after_5sec, ans_before_300sec, ent_sector, ent_function_vq, transferred_calc,
           abandoned_invite_time, callcenter_segment
    FROM deduped
)
SELECT * FROM fact
