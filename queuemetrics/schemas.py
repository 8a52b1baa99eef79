"""Column lists and schemas of the mart, the dimension, the fact and the summary."""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 grouping keys of the daily rollup, in reporting order.
ROLLUP_KEYS = (
    "row_date",
    "lob",
    "vq_name",
    "ent_client",
    "ent_clienttype",
    "ent_tfntype",
    "ent_toaddress",
    "cagtfn_ent_client",
    "ent_consortium",
    "ent_contactconstituenttype",
    "ent_function",
    "ent_language",
    "ent_programcd",
    "ent_subfunction",
    "orx_cagaccount",
    "orx_cagcarrier",
    "orx_caggroup",
    "interaction_type_code",
    "interaction_type_sk",
    "ent_offshorerestrictflag",
    "media_name",
    "group_combination_key",
    "interaction_subtype_code",
    "ent_sector",
    "cagtfn_ent_marketsegment",
)

# Rollup measures: (output name, mart column, aggregate).
ROLLUP_MEASURES = (
    ("offered", "offered", "sum"),
    ("handled", "handled", "sum"),
    ("abandoned", "abandoned", "sum"),
    ("max_abandoned_time", "max_abandoned_time", "max"),
    ("abandoned_invite", "abandoned_invite", "sum"),
    ("abandoned_short", "abandoned_short", "sum"),
    ("entered", "entered", "sum"),
    ("consult_entered", "consult_entered", "sum"),
    ("accepted", "accepted", "sum"),
    ("consult_accepted", "consult_accepted", "sum"),
    ("consult_abandoned_short", "consult_abandoned_short", "sum"),
    ("accepted_time", "accepted_time", "sum"),
    ("ans_0_to_10", "ans_0_to_10", "sum"),
    ("ans_11_to_20", "ans_11_to_20", "sum"),
    ("ans_21_to_30", "ans_21_to_30", "sum"),
    ("ans_31_to_45", "ans_31_to_45", "sum"),
    ("ans_46_to_60", "ans_46_to_60", "sum"),
    ("ans_61_to_90", "ans_61_to_90", "sum"),
    ("ans_181_to_360", "ans_181_to_360", "sum"),
    ("ans_360_and_above", "ans_360_and_above", "sum"),
    ("accepted_thr", "accepted_thr", "sum"),
    ("transfer_init_agent", "transfer_init_agent", "sum"),
    ("abandoned_time", "abandoned_time", "sum"),
    ("abn_svl", "abn_svl", "sum"),
    ("abn_10", "abn_10", "sum"),
    ("max_accepted_time", "max_accepted_time", "max"),
    ("engage_time", "engage_time", "sum"),
    ("hold_time", "hold_time", "sum"),
    ("wrap_time", "wrap_time", "sum"),
    ("consult_rcv_warm_engage_time", "consult_rcv_warm_engage_time", "sum"),
    ("consult_rcv_warm_wrap_time", "consult_rcv_warm_wrap_time", "sum"),
    ("consult_rcv_warm_hold_time", "consult_rcv_warm_hold_time", "sum"),
    ("consult_abandoned", "consult_abandoned", "sum"),
    ("consult_abandoned_invite", "consult_abandoned_invite", "sum"),
    ("hold", "hold", "sum"),
    ("abn_above_5", "abn_above_5", "sum"),
    ("ans_300", "ans_300", "sum"),
    ("transferred_calc", "engagementhandoff", "sum"),
    ("abandoned_invite_time", "abandoned_invite_time", "sum"),
)

# The 40 bigint measures of the interval mart.
MART_MEASURES = (
    "offered", "handled", "entered", "consult_entered", "accepted", "abandoned",
    "abandoned_invite", "abandoned_short", "consult_accepted", "consult_abandoned",
    "consult_abandoned_invite", "consult_abandoned_short", "accepted_time",
    "max_accepted_time", "abandoned_time", "max_abandoned_time",
    "abandoned_invite_time", "ans_0_to_10", "ans_11_to_20", "ans_21_to_30",
    "ans_31_to_45", "ans_46_to_60", "ans_61_to_90", "ans_91_to_180",
    "ans_181_to_360", "ans_360_and_above", "ans_300", "accepted_thr",
    "abn_above_5", "abn_10", "abn_svl", "engage_time", "hold_time", "wrap_time",
    "consult_rcv_warm_engage_time", "consult_rcv_warm_wrap_time",
    "consult_rcv_warm_hold_time", "hold", "transfer_init_agent", "engagementhandoff",
)

# Columns of the deduplicated queue dimension.
DIMENSION_COLUMNS = (
    "vq_name",
    "level_1",
    "level_2",
    "level_3",
    "level_4",
    "row_effective_dt",
    "row_expiration_dt",
    "included_in_executive_reporting",
)

# Columns of the LOB map (one row per classified queue version).
LOB_MAP_COLUMNS = (
    "vq_name", "business_org_name", "lobbucket", "level_2", "level_3", "startdate", "enddate",
)

S, L, D = T.StringType(), T.LongType(), T.DateType()

# The 62-column call fact, in table order.
FACT_FIELDS = (
    ("metrictype", S), ("row_date", D), ("lob", S), ("vq_name", S), ("ent_client", S),
    ("or_ent_client", S), ("cagtfn_ent_client", S), ("ent_consortium", S),
    ("ent_contactconstituenttype", S), ("ent_function", S), ("ent_language", S),
    ("ent_programcd", S), ("ent_subfunction", S), ("ent_marketsegment", S),
    ("orx_cagaccount", S), ("orx_cagcarrier", S), ("orx_caggroup", S),
    ("offered", L), ("offered_withconsult", L), ("handled", L), ("abandoned", L),
    ("abandoned_wait_ring", L), ("answerspeed", L), ("talktime", L), ("acwtime", L),
    ("holdtime", L),
    ("ans_within_10sec", L), ("ans_within_15sec", L), ("ans_within_20sec", L),
    ("ans_within_25sec", L), ("ans_within_30sec", L), ("ans_within_35sec", L),
    ("ans_within_40sec", L), ("ans_within_45sec", L), ("ans_within_50sec", L),
    ("ans_within_55sec", L), ("ans_within_60sec", L), ("ans_within_90sec", L),
    ("acceptable", L), ("transferred", L), ("abncalls", L), ("abntime", L),
    ("slvlabns", L), ("abnafter10sec", L), ("abnafter20sec", L), ("abnafter30sec", L),
    ("maxinqueue", L), ("maxocwtime", L), ("max_abandoned_time", L),
    ("skilldatalastupdatedate", D), ("aht_numerator", L), ("aht_denominator", L),
    ("hold_calls", L), ("ans_after_3mins", L), ("offered_abr_denominator", L),
    ("abn_after_5sec", L), ("ans_before_300sec", L), ("ent_sector", S),
    ("ent_function_vq", S), ("transferred_calc", L), ("abandoned_invite_time", L),
    ("callcenter_segment", S),
)
FACT_COLUMNS = tuple(name for name, _ in FACT_FIELDS)
FACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FACT_FIELDS])

# Fact columns compared ignoring case by the final de-duplication.
FACT_CASE_INSENSITIVE = ("vq_name", "ent_client", "or_ent_client", "cagtfn_ent_client", "ent_consortium")

# Bucket columns the fact carries only as NULL placeholders.
FACT_PLACEHOLDERS = (
    "ans_within_15sec", "ans_within_25sec", "ans_within_35sec", "ans_within_40sec",
    "ans_within_45sec", "ans_within_50sec", "ans_within_55sec",
    "abnafter20sec", "abnafter30sec", "maxinqueue",
)

# Fact columns that repeat another one under a second name.
FACT_COPIES = {"abncalls": "abandoned", "offered_abr_denominator": "offered", "aht_denominator": "handled"}

# Fact columns that decide whether two rows are equal; the rest are constants of a run and copies.
FACT_DECIDING = tuple(
    c for c in FACT_COLUMNS
    if c not in ("metrictype", "skilldatalastupdatedate") and c not in FACT_PLACEHOLDERS and c not in FACT_COPIES
)

# Daily summary: grouping keys, maxima, sums (placeholders left out).
SUMMARY_KEYS = ("row_date", "lob", "ent_client", "callcenter_segment")
SUMMARY_MAXIMA = ("maxocwtime", "max_abandoned_time", "skilldatalastupdatedate")
SUMMARY_SUMS = (
    "offered", "offered_withconsult", "handled", "abandoned", "abandoned_wait_ring",
    "answerspeed", "talktime", "acwtime", "holdtime", "ans_within_10sec",
    "ans_within_20sec", "ans_within_30sec", "ans_within_60sec", "ans_within_90sec",
    "acceptable", "transferred", "abncalls", "abntime", "slvlabns", "abnafter10sec",
    "aht_numerator", "aht_denominator", "hold_calls", "ans_after_3mins",
    "offered_abr_denominator", "abn_after_5sec", "ans_before_300sec",
    "transferred_calc", "abandoned_invite_time",
)
SUMMARY_COLUMNS = (
    "row_date", "lob", "ent_client", "callcenter_segment",
    "offered", "offered_withconsult", "handled", "abandoned", "abandoned_wait_ring",
    "answerspeed", "talktime", "acwtime", "holdtime", "ans_within_10sec",
    "ans_within_20sec", "ans_within_30sec", "ans_within_60sec", "ans_within_90sec",
    "acceptable", "transferred", "abncalls", "abntime", "slvlabns", "abnafter10sec",
    "maxocwtime", "max_abandoned_time", "skilldatalastupdatedate",
    "aht_numerator", "aht_denominator", "hold_calls", "ans_after_3mins",
    "offered_abr_denominator", "abn_after_5sec", "ans_before_300sec",
    "transferred_calc", "abandoned_invite_time",
)


# The interval mart as delivered, in file order (used to read it as a stream).
MART_STRING_ATTRIBUTES = (
    "lob", "ent_client", "ent_clienttype", "ent_tfntype", "ent_toaddress", "cagtfn_ent_client",
    "ent_consortium", "ent_contactconstituenttype", "ent_function", "ent_language", "ent_programcd",
    "ent_subfunction", "orx_cagaccount", "orx_cagcarrier", "orx_caggroup", "interaction_type_code",
    "ent_offshorerestrictflag", "media_name", "interaction_subtype_code", "ent_sector",
    "cagtfn_ent_marketsegment",
)
MART_SCHEMA = T.StructType(
    [T.StructField("row_date", D), T.StructField("interval_start", T.TimestampNTZType()), T.StructField("vq_name", S)]
    + [T.StructField(c, S) for c in MART_STRING_ATTRIBUTES]
    + [T.StructField("interaction_type_sk", L), T.StructField("group_combination_key", L)]
    + [T.StructField(c, L) for c in MART_MEASURES]
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)
