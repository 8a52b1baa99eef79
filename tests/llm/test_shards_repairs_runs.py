"""Balanced shards, conversation repair and periodic runs against brute force.

All texts and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from queuemetrics.llm import balanced_shards, conversation_repair, periodic_runs, queries

TURNS = "conv_id long, turn long, role string, text string, cost string"


# ------------------------------------------------------------------ periodic runs

def runs_by_trying_all_periods(words, shortest=24, times=3):
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        for same, part in itertools.groupby(range(period, len(words)), key=lambda i: words[i] == words[i - period]):
            part = list(part)
            start, length = part[0] - period, len(part) + period
            if same and length >= max(shortest, times * period):
                found.setdefault((start, length), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_those_of_trying_all_periods():
    rng = random.Random(3)
    texts = [list("a" * 200), list("ab" * 30 + "c" + "ab" * 30), list("x" * 23), list("x" * 24), []]
    for _ in range(400):
        text = []
        while len(text) < rng.choice([30, 120, 400]):
            unit = [rng.choice("ab" if rng.random() < 0.7 else "abcdefgh") for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 16, 17, 30, 40]))]
            if rng.random() < 0.3:
                unit = unit * 3 + [rng.choice("abz")]
            text += (unit * rng.choice([1, 1, 3, 4, 9]))[:rng.randint(1, 300)]
        texts.append(text)
    assert sum(len(runs_by_trying_all_periods(text)) for text in texts) > 400
    for text in texts:
        assert periodic_runs.find_runs([w.encode() for w in text]) == runs_by_trying_all_periods(text)


def test_runs_of_a_very_long_loop_take_little_time():
    words = [b"again"] * 1_000_000
    assert periodic_runs.find_runs(words) == [(0, 1_000_000, 1)]


def test_documents_with_and_without_runs(spark):
    loop = "one two three four five six seven eight nine " * 4
    docs = spark.createDataFrame(
        [(1, f"so it  goes\n{loop}end"), (2, None), (3, ""), (4, "just a few words"), (5, " \t\n"), (1, "twice")],
        "doc_id long, text string")
    got = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in queries.document_runs(docs).collect()}
    assert got == {(1, 1, 2, 36, 9, 4000), (2, 0, *[None] * 4), (3, 0, *[None] * 4), (4, 0, *[None] * 4), (5, 0, *[None] * 4), (1, 0, *[None] * 4)}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    row = queries.document_runs(docs).where("n_runs = 1").first()
    assert row.runs_sha256 == sha("2,36,9\n")
    assert row.collapsed_sha256 == sha("so it goes one two three four five six seven eight nine end")
    assert queries.document_runs(docs.limit(0)).collect() == []


# ------------------------------------------------------------------ conversation repair

def repair_by_trying_all(turns):
    """The least (cost, letters) over all edits of (role initial, fault) pairs, compared as plain text."""
    @lru_cache(maxsize=None)
    def best(at, last, inserted):
        options = []
        if at == len(turns) and last in ("", "a"):
            options.append((0, ""))
        nexts = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        if inserted < 3:
            options += [(3 + c, "I" + e) for n in nexts if n != "s" for c, e in [best(at, n, inserted + 1)]]
        if at < len(turns):
            role, fault = turns[at]
            cost, edits = best(at + 1, last, 0)
            options.append((4 + cost, "D" + edits))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if role in nexts:
                    options.append((extra + best(at + 1, role, 0)[0], "K" + best(at + 1, role, 0)[1]))
                options += [(3 + extra + c, "R" + e) for n in nexts if n != "s" for c, e in [best(at + 1, n, 0)]]
        return min(options, default=(10 ** 9, ""))
    return best(0, "", 0)


def test_edits_equal_those_of_trying_all():
    rng = random.Random(8)
    faults, roles = ["sound", "truncated", "duplicate", "blank"], "osua"
    for n in [*range(7)] * 60 + [64, 65, 130, 180]:
        turns = tuple((rng.choice("osuaua"), rng.choice(faults[:rng.choice([1, 2, 4])])) for _ in range(n))
        symbols = "".join(f"{4 * faults.index(fault) + roles.index(role):X}" for role, fault in turns)
        assert conversation_repair.cheapest_edits(symbols) == repair_by_trying_all(turns), turns


def test_conversations_with_odd_rows(spark):
    rows = [(1, 0, "system", "Be kind.", None), (1, 1, "user", "Hello there.", None), (1, 2, "assistant", "Hi!", None),
            (2, None, "user", "First?", None), (2, 5, "user", "Second?", None), (2, 5, "user", "Second?", None), (2, 9, "assistant", "cut off", None),
            (3, 1, None, None, None), (4, None, "assistant", " \n", "x"), (None, 1, "user", "Whose?", None), (5, 3, "assistant", "Sure.  ", None)]
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 6, None)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in queries.repaired_conversations(turns, ids).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hello there.\nassistant:Hi!")),
        2: (3, 0, 1, 1, 2, 10, "KIKDK", sha("user:First?\nassistant:\nuser:Second?\nassistant:cut off")),
        3: (0, 1, 0, 0, 0, 4, "D", sha("")), 4: (0, 1, 0, 0, 0, 4, "D", sha("")),
        5: (0, 0, 0, 0, 0, 3, "IK", sha("user:\nassistant:Sure.  ")),
        6: (0, 0, 0, 0, 0, 0, "", sha("")), None: (0, 0, 0, 0, 0, 3, "KI", sha("user:Whose?\nassistant:"))}
    assert queries.repaired_conversations(turns.limit(0), ids.limit(0)).collect() == []


def test_a_conversation_spread_over_many_tasks(spark):
    n = 5000
    turns = spark.range(n, numPartitions=7).select(
        F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat(F.lit("Turn "), "id", F.lit(".")).alias("text"))
    row = queries.repaired_conversations(turns.where("turn <> 2500"), turns).first()
    assert (row.gaps, row.cost, row.illegal) == (1, 3, 1) and row.audit == "K" * 2500 + "I" + "K" * 2499
    lines = "\n".join("user:" if i == 2500 else f"{('user', 'assistant')[i % 2]}:Turn {i}." for i in range(n))
    assert row.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()


# ------------------------------------------------------------------ balanced shards

def shards_of(spark, links, shards=4):
    rows = spark.createDataFrame(list(enumerate(links)), "id long, name string").repartition(5)
    found = balanced_shards.balanced_shards(rows, "id", F.col("name"), shards).collect()
    assert sorted(r.id for r in found) == list(range(len(links)))
    sizes = Counter(r.shard for r in found)
    assert max(sizes.values(), default=0) - min((sizes[s] for s in range(shards)), default=0) <= 1
    assert sorted((r.shard, r.slot) for r in found) == [(s, i) for s in range(shards) for i in range(sizes[s])]
    held: dict = {}
    for r in found:
        held.setdefault(r.name, Counter())[r.shard] += 1
    return held


def test_linked_rows_share_a_shard_where_they_fit(spark):
    rng = random.Random(2)
    links = [f"pair {i // 2}" for i in range(60)] + ["many"] * 25 + [None] * 80 + [f"alone {i}" for i in range(75)]
    rng.shuffle(links)
    held = shards_of(spark, links)
    assert all(len(spots) == 1 for name, spots in held.items() if name is not None)


def test_a_group_larger_than_a_shard_fills_few(spark):
    held = shards_of(spark, ["hot"] * 70 + ["copy"] * 10 + [None] * 83)
    assert len(held["hot"]) == 2 and len(held["copy"]) == 1


def test_shards_without_room_to_spare(spark):
    held = shards_of(spark, [f"group {i % 8}" for i in range(80)])
    # Dealt out by chance, a group of ten has about 37 of its 45 pairs cut.
    cut = sum((100 - sum(n * n for n in spots.values())) / 2 for spots in held.values())
    assert cut < 8 * 25


@pytest.mark.parametrize("links", [[], ["one"], ["same"] * 3])
def test_fewer_rows_than_shards(spark, links):
    shards_of(spark, links)
