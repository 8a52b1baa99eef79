"""Shards of even size that keep linked rows together, by balanced label propagation.

Rows with equal keys are linked. All rows are first dealt out evenly. In each round every group
of linked rows looks at the shards that its members are in and at the room there, and asks to
move its other members to the best one. Shards grant moves within quotas: what two shards ask
of each other is exchanged, and the rest takes the room that unlinked rows can make. The
rounds end when no fewer links are cut. Shard sizes differ by one row at most, before and after.

A group is held as its row count per shard, never as pairs of rows, and running numbers are
taken over small cells, so a key with a third of all rows is no larger task than others. A
group larger than a shard fills several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuemetrics.llm.common import groups_for, staged

# Rows of a cell, the unit in which rows are numbered.
CELL_ROWS = 50_000
LEAST_CELLS = 1024
ROUNDS = 20


def running_total(rows: DataFrame, group: list[str], order: str, amount: Column, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all earlier rows of the same group, as ``name``.

    Rows are ordered by their column ``cell`` and then ``order``. Only the totals of the cells
    of a group meet in one task.
    """
    key = [*group, "cell"]
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(*key).agg(F.sum(amount).alias("_amount"))
    earlier = F.sum("_amount").over(before(Window.partitionBy(*(group or [F.lit(0)])).orderBy("cell")))
    starts = cells.select(*key, F.coalesce(earlier, F.lit(0)).alias("_start"))
    within = F.coalesce(F.sum(amount).over(before(Window.partitionBy(*key).orderBy(order))), F.lit(0))
    return rows.withColumn("_within", within).join(starts, key).withColumn(name, F.col("_start") + F.col("_within")).drop("_start", "_within")


def _wishes(held: DataFrame, room: Column) -> DataFrame:
    """Rows that each group wants to move: ``link``, ``source``, ``target`` and ``n``."""
    groups = held.groupBy("link").agg(F.collect_list(F.struct("shard", "n")).alias("spots"), F.sum("n").alias("size"))
    # Best is a shard with room, where most members can be together, then the one that has most of
    # them. A hash breaks ties, so that groups don't all choose the same shard. The shard with most
    # room is open to all, should those of the members be full.
    roomiest = F.array_position(room, F.array_max(room)) - 1
    open_to_all = F.struct(roomiest, F.lit(0)).cast("struct<shard:int,n:bigint>")
    rated = F.transform(F.array_append("spots", open_to_all), lambda s: F.struct(
        (F.get(room, s["shard"]) > 0).alias("has_room"), F.least("size", s["n"] + F.get(room, s["shard"])).alias("together"),
        s["n"].alias("n"), F.xxhash64("link", s["shard"]).alias("tie"), s["shard"].alias("shard")))
    asked = groups.withColumn("best", F.array_max(rated)).select("link", "best", F.explode("spots").alias("s"))
    # Members move where more can be together than are now; between full shards, equal parts change places.
    gains = (F.col("s.n") < F.col("best.together")) | (~F.col("best.has_room") & (F.col("s.n") == F.col("best.n")))
    return asked.where((F.col("s.shard") != F.col("best.shard")) & gains).select(
        "link", F.col("s.shard").alias("source"), F.col("best.shard").alias("target"), "s.n")


def _quotas(wishes: DataFrame, room: Column) -> DataFrame:
    """Rows that may move between two shards; a table of at most one row for each pair of shards."""
    asked = wishes.groupBy("source", "target").agg(F.sum("n").alias("asked"))
    back = asked.select(F.col("source").alias("target"), F.col("target").alias("source"), F.col("asked").alias("back"))
    exchange = asked.join(back, ["source", "target"], "left").withColumn("swap", F.least("asked", F.coalesce("back", F.lit(0))))
    rest = F.col("asked") - F.col("swap")
    taken = F.sum(rest).over(Window.partitionBy("target").orderBy("source").rowsBetween(Window.unboundedPreceding, -1))
    left = F.greatest(F.get(room, F.col("target")) - F.coalesce(taken, F.lit(0)), F.lit(0))
    return exchange.select("source", "target", (F.col("swap") + F.least(rest, left)).alias("quota"))


def _cut_links(held: DataFrame) -> float:
    """Pairs of linked rows that lie in different shards."""
    n = F.col("n").cast("double")
    sizes = held.groupBy("link").agg(F.sum(n).alias("size"), F.sum(n * n).alias("together"))
    return sizes.agg(F.sum(F.col("size") * F.col("size") - F.col("together")) / 2).first()[0] or 0.0


def _propagate(held: DataFrame, capacity: list[int], cells: int, rounds: int) -> tuple[DataFrame, list[int]]:
    """Move linked rows until no fewer links are cut; returns the rows per group and shard, and per shard."""
    cut = None
    while True:
        load = {row["shard"]: row["n"] for row in held.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        loads = [load.get(shard, 0) for shard in range(len(capacity))]
        now = _cut_links(held)
        if cut is not None and now >= cut:
            return best
        best, cut = (held, loads), now
        if not cut or not rounds:
            return best
        rounds -= 1
        room = F.array(*[F.lit(most - n).cast("long") for most, n in zip(capacity, loads)])
        wishes = staged(_wishes(held, room).withColumn("cell", F.pmod(F.xxhash64("link"), F.lit(cells))), "wishes")
        asked = running_total(wishes, ["source", "target"], "link", F.col("n"), "ahead")
        granted = asked.join(F.broadcast(_quotas(wishes, room)), ["source", "target"]).withColumn(
            "n", F.least("n", F.col("quota") - F.col("ahead"))).where("n > 0")
        moves = granted.select("link", F.explode(F.array(
            F.struct(F.col("source").alias("shard"), (-F.col("n")).alias("n")), F.struct(F.col("target").alias("shard"), F.col("n"))
        )).alias("m")).select("link", "m.shard", "m.n")
        held = staged(held.unionByName(moves).groupBy("link", "shard").agg(F.sum("n").alias("n")).where("n > 0"), "held")


def balanced_shards(rows: DataFrame, row_id: str, link: Column, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Put every row into one of ``shards`` shards, rows with equal ``link`` together where they fit.

    Returns the rows with ``shard`` (from 0) and ``slot``, the row's place in its shard without
    gaps. ``link`` is a short key, such as a digest of a text; rows whose link is null are not
    linked to each other. Row ids may be null or occur again. ``rows`` may not have columns
    called link, cell, start, shard or slot.
    """
    cells = groups_for(rows.count(), CELL_ROWS, at_least=LEAST_CELLS)
    single = F.concat(F.lit("row "), F.monotonically_increasing_id()).cast("binary")
    keyed = staged(rows.withColumns({
        "link": F.coalesce(link.cast("binary"), single),
        "cell": F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(cells))}), "rows")
    total = keyed.count()
    capacity = [total // shards + (shard < total % shards) for shard in range(shards)]
    one = F.lit(1).cast("long")
    dealt = running_total(keyed, [], row_id, one, "place").withColumn("shard", (F.col("place") % shards).cast("int"))
    spots = staged(dealt.groupBy("link", "cell", "shard").agg(F.count("*").alias("n")), "spots")

    sizes = spots.groupBy("link").agg(F.sum("n").alias("size")).where("size > 1")
    held = staged(spots.join(sizes, "link", "left_semi").groupBy("link", "shard").agg(F.sum("n").alias("n")), "held")
    held, loads = _propagate(held, capacity, cells, rounds)

    # A group's rows take its places in order: the first shard's share, then the next one's.
    # Unlinked rows form one more group, which fills what is left of each shard.
    up_to = lambda shard: F.aggregate("spots", F.lit(0).cast("long"), lambda n, s: n + F.when(s["shard"] <= shard, s["n"]).otherwise(0))
    linked = held.groupBy("link").agg(F.collect_list(F.struct("shard", "n")).alias("spots")).select(
        "link", F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), up_to).alias("ends"))
    free = [most - load for most, load in zip(capacity, loads)]
    others = F.array(*[F.lit(sum(free[:shard + 1])).cast("long") for shard in range(shards)])
    blocks = spots.groupBy("link", "cell").agg(F.sum("n").alias("n")).join(linked, "link", "left")
    group = F.when(F.col("ends").isNull(), F.lit(b"")).otherwise(F.col("link"))
    starts = running_total(staged(blocks.withColumn("group", group), "blocks"), ["group"], "link", F.col("n"), "start")
    within = F.row_number().over(Window.partitionBy("link", "cell").orderBy(row_id)) - 1
    placed = keyed.withColumn("_within", within).join(
        starts.select("link", "cell", "start", F.coalesce("ends", others).alias("ends")), ["link", "cell"])
    place = F.col("start") + F.col("_within")
    found = placed.withColumn("_place", place).withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("_place"))))
    kept = staged(found.select(*rows.columns, "cell", "shard"), "shards")
    return running_total(kept, ["shard"], row_id, one, "slot").select(*rows.columns, "shard", "slot")
