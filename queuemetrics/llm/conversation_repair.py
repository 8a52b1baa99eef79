"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A well-formed conversation is empty, or one optional system turn followed by pairs of a user
and an assistant turn. Each turn is kept, given another role or deleted, and empty turns may
be inserted anywhere; the cheapest edits win, and of equally cheap ones those whose letters
(Delete, Insert, Keep, Rerole) come first in the alphabet.

Both wishes are one whole number. Its high digits hold the cost. Its low digits, a fixed
number of them, hold the letters in order and end in zeros, so that smaller numbers are
earlier words. Every edit adds its own cost and digit, and the least sum over the paths from
the first turn to the end decides everything.

Turns are taken by ``turn`` (nulls first), ties by role and text. Null roles and texts count
as empty ones; a row without a known role can be given one or deleted. Repeated rows are
duplicates. Rows without a conversation id form one conversation.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuemetrics.llm.common import once, staged

# Where a conversation stands: at its start, or after a turn of one of three roles.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWERS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
ENDS = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}

# Faults of a turn; blank and duplicate turns have to go.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

# Digits of the letters, in alphabetical order; 0 is the padding behind the last one.
LETTERS = "\0DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, len(LETTERS))
BITS = 3

SPACE = " \t\n\x0b\x0c\r"
# Turns solved at once; longer conversations are put together from such blocks.
BLOCK = 64


def _turn_moves(fault: int, role: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """What may become of a turn in each state: the state after it, cost, letters and their number."""
    moves = {}
    for state, followers in FOLLOWERS.items():
        moves[state] = [(state, DELETE_COST, DELETE, 1)]
        if fault < DUPLICATE:
            extra = TRUNCATED_COST * (fault == TRUNCATED)
            moves[state] += [(role, extra, KEEP, 1)] * (role in followers)
            moves[state] += [(after, extra + REROLE_COST, REROLE, 1) for after in followers if after in ROLES]
    return moves


_INSERTS = {state: [(after, INSERT_COST, INSERT, 1) for after in followers if after in ROLES]
            for state, followers in FOLLOWERS.items()}


def _follow(paths: dict, moves: dict, top: int) -> dict:
    """Paths one move on. Of those that meet after as many letters, the least number stays."""
    best: dict = {}
    for (state, used), number in paths.items():
        for after, cost, letters, count in moves[state]:
            node = after, used + count
            total = number + (cost << top) + (letters << top - BITS * node[1])
            if node not in best or total < best[node]:
                best[node] = total
    return best


def _cheapest(paths: dict, top: int) -> dict:
    """The paths that cost least to reach their state; letters matter only among those."""
    least: dict = {}
    for (state, _), number in paths.items():
        least[state] = min(number >> top, least.get(state, number >> top))
    return {node: number for node, number in paths.items() if number >> top == least[node[0]]}


def _with_inserts(paths: dict, top: int) -> dict:
    """Paths with up to two inserted turns; a third would only lead back to the same state."""
    more = paths
    for _ in range(2):
        more = _follow(more, _INSERTS, top)
        for node, number in more.items():
            paths = {**paths, node: min(number, paths.get(node, number))}
    return _cheapest(paths, top)


def _width(turns: int) -> int:
    """Bits for the letters of so many turns, with two inserts around each."""
    return BITS * (3 * turns + 2)


@lru_cache(maxsize=4096)
def _block_moves(symbols: str) -> dict[int, list[tuple[int, int, int, int]]]:
    """The moves through a block of turns, as if it were a single turn."""
    top = _width(len(symbols))
    moves: dict = {}
    for start in FOLLOWERS:
        paths = {(start, 0): 0}
        for symbol in symbols:
            paths = _cheapest(_follow(_with_inserts(paths, top), _turn_moves(*divmod(int(symbol, 16), 4)), top), top)
        moves[start] = [(state, number >> top, (number & (1 << top) - 1) >> top - BITS * used, used)
                        for (state, used), number in paths.items()]
    return moves


@lru_cache(maxsize=4096)
def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Least cost and edit letters of a conversation, given one hexadecimal digit per turn.

    A digit is four times the turn's fault plus its role.
    """
    top = _width(len(symbols))
    paths = {(START, 0): 0}
    for at in range(0, len(symbols), BLOCK):
        paths = _cheapest(_follow(paths, _block_moves(symbols[at:at + BLOCK]), top), top)
    number = min(number for (state, _), number in _with_inserts(paths, top).items() if state in ENDS)
    digits = f"{number & (1 << top) - 1:0{top // BITS}o}".rstrip("0") if top else ""
    return number >> top, "".join(LETTERS[int(digit)] for digit in digits)


def _solve(symbols: pa.Array) -> pa.Array:
    rows = [cheapest_edits(text) for text in symbols.to_pylist()]
    return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], type=pa.int64()), pa.array([r[1] for r in rows], type=pa.string())],
                                      names=["cost", "edits"])


# Columns that put turns in order; the start of a text and its digest stand for the whole text.
ORDER = ("conv_id", "turn", "role", "head", "digest")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` turns by their first fault, ``illegal``
    neighbours, ``cost`` and ``edits``.

    Turns are sorted over all tasks and become one character each, so a conversation with a
    large share of all turns is never gathered as texts.
    """
    given = _filled(turns)
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    known = F.position(F.left("role", F.lit(1)), F.lit("sua"))
    marked = given.select(
        *ORDER, F.when(F.left("role", F.lit(1)) == "", 0).otherwise(known).alias("speaker"),
        F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND).alias("fault"),
        F.monotonically_increasing_id().alias("row"))
    # Equal rows are interchangeable; the row number only spreads them over tasks.
    keys = [*ORDER, "row"]
    placed = staged(marked.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("head", "row").withColumn(
        "place", F.monotonically_increasing_id()), "turns")
    first = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != BLANK) & F.col("first").isNull(), DUPLICATE).otherwise(F.col("fault"))
    symbols = placed.join(first, "place", "left").select("conv_id", "place", F.hex(4 * fault + F.col("speaker")).alias("symbol"))
    joined = _in_order(symbols.withColumn("part", F.shiftright("place", 12)), ["conv_id", "part"], "place")
    whole = _in_order(joined, ["conv_id"], "part")
    numbers = placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    solved = whole.withColumn("best", once(_solve, "struct<cost:bigint,edits:string>")(F.col("symbol")))
    count = lambda digits: F.regexp_count("symbol", F.lit(f"[{digits}]")).cast("long")
    report = solved.select(
        F.col("conv_id").alias("id"), count("C-F").alias("blank"), count("89AB").alias("duplicate"), count("4-7").alias("truncated"),
        # A pair of neighbours is legal as system-user, user-assistant or assistant-user.
        (F.length("symbol") - 1 - count_legal(F.col("symbol"))).cast("long").alias("illegal"), "best.cost", "best.edits")
    return report.join(numbers, F.col("id").eqNullSafe(F.col("conv_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits")


def count_legal(symbols: Column) -> Column:
    """Neighbouring turns whose roles may follow each other."""
    role = F.translate(symbols, "0123456789ABCDEF", "osua" * 4)
    return F.regexp_count(role, F.lit("s(?=u)|u(?=a)|a(?=u)"))


def _in_order(rows: DataFrame, group: list[str], place: str) -> DataFrame:
    """The symbols of each group as one text, by ``place``."""
    sorted_rows = F.array_sort(F.collect_list(F.struct(place, "symbol")))
    return rows.groupBy(*group).agg(F.array_join(F.transform(sorted_rows, lambda r: r["symbol"]), "").alias("symbol"))


def _filled(turns: DataFrame) -> DataFrame:
    empty = F.lit("")
    given = turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    return given.withColumns({"head": F.left("text", F.lit(64)), "digest": F.unhex(F.md5("text"))})


def _apply(batches):
    """Carry out each conversation's edits on its turns, which follow the row that holds them."""
    edits, at, state, place, conversation = "", 0, START, 0, None
    for batch in batches:
        out: dict[str, list] = {"conv_id": [], "place": [], "role": [], "text": []}
        for conv_id, plan, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if plan is not None:
                edits, at, state, place, conversation = plan, 0, START, 0, conv_id
            else:
                letter, at = edits[at], at + 1
                if letter != "D":
                    state = SYSTEM if letter == "K" and role.startswith("s") else FOLLOWERS[state][-1]
                    _add(out, conversation, place, role if letter == "K" else ROLES[state], text)
                    place += 1
            while edits[at:at + 1] == "I":
                state, at = FOLLOWERS[state][-1], at + 1
                _add(out, conversation, place, ROLES[state], "")
                place += 1
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
            {"conv_id": pa.int64(), "place": pa.int64(), "role": pa.string(), "text": pa.string()}))


def _add(out: dict[str, list], *values) -> None:
    for column, value in zip(out.values(), values):
        column.append(value)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of ``plan_repairs``: ``conv_id``, ``place`` from 0, ``role`` and ``text``.

    Each conversation lies in one partition, in order; its turns stream through the task.
    """
    given = _filled(turns).withColumn("edits", F.lit(None).cast("string"))
    edits = plans.select("conv_id", "edits")
    rows = given.unionByName(edits, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("edits").isNull(), *ORDER[1:])
    return rows.select("conv_id", "edits", "role", "text").mapInArrow(_apply, "conv_id long, place long, role string, text string")
