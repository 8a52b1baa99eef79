"""Views over the daily rollup: each step of the fact build, shown per rollup row.

These expose one rule family at a time (client choice, attribute cleansing,
volume, handle time, answer speed, abandons) with the 25 rollup keys beside
the result, so a rule can be checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.call_metrics import Regime, abandon_measures, answer_buckets, modified_abandoned
from ..functions.cleansing import (
    callcenter_segment,
    decode_constituent,
    decode_subfunction,
    fill_unassigned,
    fill_unknown,
    function_from_queue_name,
    resolve_lob,
)
from ..operators.enrich import queue_admission
from ..schemas import ROLLUP_KEYS

KEYS = list(ROLLUP_KEYS)


def select_client_columns(rollup: DataFrame) -> DataFrame:
    """Each rollup row twice, once per client flag value, with the reported client columns.

    One rollup feeds both flag values: the flag is generated per row rather
    than by rolling the mart up twice.
    """
    flagged = rollup.select(*KEYS, F.explode(F.array(F.lit(0), F.lit(1))).alias("use_original_ent_client"))
    return flagged.select(
        *KEYS,
        F.col("use_original_ent_client").cast("int"),
        F.when(F.col("use_original_ent_client") == 1, fill_unassigned("ent_client"))
        .otherwise(fill_unassigned("cagtfn_ent_client"))
        .alias("ent_client_out"),
        fill_unassigned("ent_client").alias("or_ent_client"),
        fill_unassigned("cagtfn_ent_client").alias("cagtfn_ent_client_out"),
    )


def fill_unknown_attributes(rollup: DataFrame) -> DataFrame:
    """The ten cleaned attributes next to the raw rollup keys."""
    plain = ("ent_consortium", "ent_function", "ent_language", "ent_programcd",
             "orx_cagaccount", "orx_cagcarrier", "orx_caggroup")
    return rollup.select(
        *KEYS,
        *[fill_unknown(c).alias(f"{c}_out") for c in plain],
        decode_constituent("ent_contactconstituenttype").alias("ent_contactconstituenttype_out"),
        decode_subfunction("ent_subfunction").alias("ent_subfunction_out"),
        fill_unknown("cagtfn_ent_marketsegment").alias("ent_marketsegment"),
    )


def decode_codes(mart: DataFrame) -> DataFrame:
    """Every distinct constituent value of the mart with its decoded name."""
    values = mart.select("ent_contactconstituenttype").distinct()
    return values.select("ent_contactconstituenttype", decode_constituent("ent_contactconstituenttype").alias("decoded"))


def function_from_queue_names(mart: DataFrame) -> DataFrame:
    """Every distinct (queue name, raw function) pair with the function reported for it."""
    pairs = mart.select("vq_name", "ent_function").distinct()
    return pairs.select("vq_name", "ent_function", function_from_queue_name("vq_name", "ent_function").alias("ent_function_vq"))


def resolve_lob_segments(labelled: DataFrame) -> DataFrame:
    """Every distinct (bucket, sector) pair of labelled rows with the reported LOB and segment."""
    pairs = labelled.select("lobbucket", "ent_sector").distinct()
    return pairs.select(
        "lobbucket",
        "ent_sector",
        resolve_lob("lobbucket", "ent_sector").alias("lob"),
        callcenter_segment("lobbucket").alias("callcenter_segment"),
    )


def queue_name_admission(mart: DataFrame, dim: DataFrame, start) -> DataFrame:
    """Per distinct mart queue name: exclusion pattern, exemption and the admission verdict."""
    return queue_admission(mart.select("vq_name").distinct(), dim, start)


def call_volume_metrics(rollup: DataFrame, window: C.RunWindow) -> DataFrame:
    cols = Regime.for_window(window).call_volume()
    order = ("offered", "offered_withconsult", "handled", "abandoned", "abncalls",
             "abandoned_wait_ring", "offered_abr_denominator")
    return rollup.select(*KEYS, *[cols[c].alias(c) for c in order])


def handle_time_metrics(rollup: DataFrame, window: C.RunWindow) -> DataFrame:
    cols = Regime.for_window(window).handle_times()
    order = ("talktime", "acwtime", "holdtime", "aht_numerator", "aht_denominator",
             "hold_calls", "transferred", "transferred_calc")
    return rollup.select(*KEYS, *[cols[c].alias(c) for c in order])


def answer_speed_buckets(rollup: DataFrame) -> DataFrame:
    cols = answer_buckets()
    return rollup.select(*KEYS, *[v.alias(k) for k, v in cols.items()])


def abandon_metrics(rollup: DataFrame) -> DataFrame:
    cols = abandon_measures()
    return rollup.select(*KEYS, *[v.alias(k) for k, v in cols.items()])


def unmapped_queue_days(labelled: DataFrame) -> DataFrame:
    """Queues whose rollup rows found no valid LOB version, with their days, rows and calls entered."""
    return (
        labelled.where(F.col("lobbucket").isNull())
        .groupBy("vq_name")
        .agg(
            F.countDistinct("row_date").alias("days"),
            F.count(F.lit(1)).alias("rollup_rows"),
            F.sum("entered").alias("entered"),
        )
    )


def offered_regime_comparison(rollup: DataFrame) -> DataFrame:
    """Daily offered totals under the newer and the older offered formula."""
    new = F.col("accepted") + modified_abandoned("abandoned", "abandoned_invite")
    old = F.col("entered") - F.col("abandoned_short")
    daily = rollup.groupBy("row_date").agg(F.sum(new).alias("offered_new"), F.sum(old).alias("offered_old"))
    return daily.withColumn("difference", F.col("offered_new") - F.col("offered_old"))
