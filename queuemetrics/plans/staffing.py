"""How many agents a team needs, from its load and the Erlang C model of a waiting queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleansing import function_from_queue_name
from .mart_profiles import half_hour_slot, iso_weekday

SLOT_SECONDS = 1800


def agents_for(load: Column, handle_time: Column, share: float = 0.8, within: float = 20.0) -> Column:
    """Least number of agents that answers ``share`` of calls ``within`` so many seconds.

    ``load`` is in erlangs, ``handle_time`` in seconds. The chance that a call finds all agents
    busy follows from that for one agent fewer, so each number is tried in turn. Two square
    roots of the load more than the load are always enough for shares up to 0.8.
    """
    enough = F.ceil(load + 2 * F.sqrt(load) + 2)

    def one_more(state: Column, n: Column) -> Column:
        blocked = load * state["blocked"] / (n + load * state["blocked"])
        waits = n * blocked / (n - load * (1 - blocked))
        served = (n > load) & (1 - waits * F.exp(-(n - load) * within / handle_time) >= share)
        return F.struct(blocked.alias("blocked"), F.coalesce(state["agents"], F.when(served, n)).alias("agents"))

    start = F.struct(F.lit(1.0).alias("blocked"), F.lit(None).cast("long").alias("agents"))
    return F.aggregate(F.sequence(F.lit(1).cast("long"), enough), start, one_more)["agents"]


def agents_needed_by_team(mart: DataFrame) -> DataFrame:
    """Agents per team, weekday and half-hour for 80% of calls answered within 20 seconds.

    A team is the function that a queue's name or attribute gives. Calls are an average over all
    days of that weekday; the handle time is that of all accepted calls. ``agents`` is NULL
    where either is missing, zero or negative.
    """
    dated = mart.where(F.col("row_date").isNotNull())
    keys = {"team": function_from_queue_name("vq_name", "ent_function"), "weekday": iso_weekday(), "slot": half_hour_slot()}
    sums = dated.groupBy(*[c.alias(name) for name, c in keys.items()]).agg(
        *[F.sum(c).alias(c) for c in ("entered", "engage_time", "wrap_time", "hold_time", "accepted")])
    days = dated.select("row_date").distinct().groupBy(iso_weekday().alias("weekday")).agg(F.count(F.lit(1)).alias("days"))
    handled = (F.col("engage_time") + F.col("wrap_time") + F.col("hold_time")).cast("double")
    # At most seven rows, one per weekday.
    rated = sums.join(F.broadcast(days), "weekday").select(
        *keys, (F.col("entered").cast("double") / F.col("days")).alias("calls"),
        F.when(F.col("accepted") != 0, handled / F.nullif("accepted", F.lit(0))).alias("aht"))
    known = (F.col("calls") > 0) & (F.col("aht") > 0)
    load = F.when(known, F.col("calls") * F.col("aht") / SLOT_SECONDS)
    return rated.withColumn("agents", F.when(known, agents_for(load, F.col("aht"))))
