-- One row per mart row and failed check.
WITH checks AS (
    SELECT row_date, interval_start, vq_name, loaded_at,
           row_date IS NULL AS null_date,
           vq_name IS NULL AS null_queue,
           COALESCE(offered < 0, FALSE) OR COALESCE(handled < 0, FALSE) OR COALESCE(entered < 0, FALSE)
           OR COALESCE(consult_entered < 0, FALSE) OR COALESCE(accepted < 0, FALSE) OR COALESCE(abandoned < 0, FALSE)
           OR COALESCE(abandoned_invite < 0, FALSE) OR COALESCE(abandoned_short < 0, FALSE)
           OR COALESCE(consult_accepted < 0, FALSE) OR COALESCE(consult_abandoned < 0, FALSE)
           OR COALESCE(consult_abandoned_invite < 0, FALSE) OR COALESCE(consult_abandoned_short < 0, FALSE)
           OR COALESCE(accepted_time < 0, FALSE) OR COALESCE(max_accepted_time < 0, FALSE)
           OR COALESCE(abandoned_time < 0, FALSE) OR COALESCE(max_abandoned_time < 0, FALSE)
           OR COALESCE(abandoned_invite_time < 0, FALSE) OR COALESCE(ans_0_to_10 < 0, FALSE)
           OR COALESCE(ans_11_to_20 < 0, FALSE) OR COALESCE(ans_21_to_30 < 0, FALSE) OR COALESCE(ans_31_to_45 < 0, FALSE)
           OR COALESCE(ans_46_to_60 < 0, FALSE) OR COALESCE(ans_61_to_90 < 0, FALSE) OR COALESCE(ans_91_to_180 < 0, FALSE)
           OR COALESCE(ans_181_to_360 < 0, FALSE) OR COALESCE(ans_360_and_above < 0, FALSE) OR COALESCE(ans_300 < 0, FALSE)
           OR COALESCE(accepted_thr < 0, FALSE) OR COALESCE(abn_above_5 < 0, FALSE) OR COALESCE(abn_10 < 0, FALSE)
           OR COALESCE(abn_svl < 0, FALSE) OR COALESCE(engage_time < 0, FALSE) OR COALESCE(hold_time < 0, FALSE)
           OR COALESCE(wrap_time < 0, FALSE) OR COALESCE(consult_rcv_warm_engage_time < 0, FALSE)
           OR COALESCE(consult_rcv_warm_wrap_time < 0, FALSE) OR COALESCE(consult_rcv_warm_hold_time < 0, FALSE)
           OR COALESCE(hold < 0, FALSE) OR COALESCE(transfer_init_agent < 0, FALSE)
           OR COALESCE(engagementhandoff < 0, FALSE) AS negative
    FROM queue_interval
)
SELECT row_date, interval_start, vq_name, loaded_at, 'null_date' AS problem FROM checks WHERE null_date
UNION ALL SELECT row_date, interval_start, vq_name, loaded_at, 'null_queue' FROM checks WHERE null_queue
UNION ALL SELECT row_date, interval_start, vq_name, loaded_at, 'negative' FROM checks WHERE negative
