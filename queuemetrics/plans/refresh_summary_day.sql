-- Daily summary of the call fact for 2020-01-01..2022-07-03.
SELECT row_date, lob, ent_client, callcenter_segment,
       CAST(SUM(offered) AS BIGINT) AS offered, CAST(SUM(offered_withconsult) AS BIGINT) AS offered_withconsult,
       CAST(SUM(handled) AS BIGINT) AS handled, CAST(SUM(abandoned) AS BIGINT) AS abandoned,
       CAST(SUM(abandoned_wait_ring) AS BIGINT) AS abandoned_wait_ring, CAST(SUM(answerspeed) AS BIGINT) AS answerspeed,
       CAST(SUM(talktime) AS BIGINT) AS talktime, CAST(SUM(acwtime) AS BIGINT) AS acwtime,
       CAST(SUM(holdtime) AS BIGINT) AS holdtime, CAST(SUM(ans_within_10sec) AS BIGINT) AS ans_within_10sec,
       CAST(SUM(ans_within_20sec) AS BIGINT) AS ans_within_20sec, CAST(SUM(ans_within_30sec) AS BIGINT) AS ans_within_30sec,
       CAST(SUM(ans_within_60sec) AS BIGINT) AS ans_within_60sec, CAST(SUM(ans_within_90sec) AS BIGINT) AS ans_within_90sec,
       CAST(SUM(acceptable) AS BIGINT) AS acceptable, CAST(SUM(transferred) AS BIGINT) AS transferred,
       CAST(SUM(abncalls) AS BIGINT) AS abncalls, CAST(SUM(abntime) AS BIGINT) AS abntime,
       CAST(SUM(slvlabns) AS BIGINT) AS slvlabns, CAST(SUM(abnafter10sec) AS BIGINT) AS abnafter10sec,
       MAX(maxocwtime) AS maxocwtime, MAX(max_abandoned_time) AS max_abandoned_time,
       MAX(skilldatalastupdatedate) AS skilldatalastupdatedate,
       CAST(SUM(aht_numerator) AS BIGINT) AS aht_numerator, CAST(SUM(aht_denominator) AS BIGINT) AS aht_denominator,
       CAST(SUM(hold_calls) AS BIGINT) AS hold_calls, CAST(SUM(ans_after_3mins) AS BIGINT) AS ans_after_3mins,
       CAST(SUM(offered_abr_denominator) AS BIGINT) AS offered_abr_denominator,
       CAST(SUM(abn_after_5sec) AS BIGINT) AS abn_after_5sec, CAST(SUM(ans_before_300sec) AS BIGINT) AS ans_before_300sec,
       CAST(SUM(transferred_calc) AS BIGINT) AS transferred_calc,
       CAST(SUM(abandoned_invite_time) AS BIGINT) AS abandoned_invite_time
FROM vq_call_fact
WHERE row_date BETWEEN DATE '2020-01-01' AND DATE '2022-07-03'
GROUP BY row_date, lob, ent_client, callcenter_segment
