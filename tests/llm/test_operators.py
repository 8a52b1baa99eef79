"""The text and vector operators against brute force, round trips and held-out rows.

All texts and pages here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from queuemetrics.llm import (
    bloom_lm, byte_bpe, common, language_id, ngram_join, packing, page_text, quality, repeated_passages, vector_dedup, vector_search)
from queuemetrics.llm.components import connected_components
from queuemetrics.llm.vectors import usable_vectors

DOCS = "doc_id long, text string, lang string, source string, score string"
WORDS = {"en": "the of and with thing house water green walk under".split(), "de": "der die und nicht haus wasser grün gehen über straße".split()}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "er", "en", "s", "ly", "t"]) + rng.choice(["", "", "."]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, empty texts, repeated rows, copies and a column named like a result."""
    rng = random.Random(5)
    rows = [(i, sentence(rng, "de" if i % 3 == 0 else "en", rng.randint(1, 300)), "de" if i % 3 == 0 else "en", f"s{i % 4}", "x") for i in range(120)]
    shared = sentence(rng, "en", 200)
    rows += [(200 + i, f"{sentence(rng, 'en', 20)} {shared} {sentence(rng, 'en', 30)}", "en", None, None) for i in range(3)]
    rows += [(300, rows[5][1], "en", "s1", "x"), (301, rows[5][1] + " more", None, "s1", "x"), rows[7], rows[7]]
    rows += [(400, None, "en", "s0", None), (401, "", "en", "s0", None), (402, "123 --- !", None, None, None), (None, "the house", "en", None, None)]
    rows += [(403, "ab" * 3000, "en", "s0", None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_byte_bpe_matches_the_library_and_decodes_back(docs):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    codec = byte_bpe.ByteBpe(ranks)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={token: rank for rank, token in codec.tokens.items()})
    rng = random.Random(1)
    tokens = list(codec.tokens.values())
    texts = [b"".join(rng.choices(tokens, k=6)).decode("utf-8", "replace") for _ in range(500)] + ["", "a" * 5000, " \t\n 日本語 🙂 it's"]
    for text in texts:
        ids = codec.encode(text)
        assert ids.tolist() == known.encode_ordinary(text)
        assert "".join(codec.decode_stream([[i] for i in ids.tolist()])) == text
    back = docs.withColumn("ids", byte_bpe.encode_text(F.col("text"), ranks)).withColumn("back", byte_bpe.decode_ids(F.col("ids"), ranks))
    assert all(r.back == (r.text or "") for r in back.collect())
    both = docs.select("text", byte_bpe.round_trip(F.col("text"), ranks).alias("r"), byte_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    assert all(r.r.decoded == (r.text or "") and r.r.ids == r.ids for r in both.collect())
    assert both.limit(0).collect() == []


def test_packing_keeps_every_token_once(spark, docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    json = byte_bpe.read_ranks(path)
    tokenizer = Tokenizer.from_file(path)
    cut = docs.select("doc_id", "text", F.explode(packing.token_pieces(F.col("text"), json, capacity=64)).alias("p")).select("doc_id", "text", "p.*")
    for row in cut.where("piece = 0").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == ids[:64]
    rows = packing.pack(cut.drop("text", "ids").cache(), capacity=64, group_pieces=200).collect()
    assert len(rows) == cut.count()
    bins: dict = {}
    for row in rows:
        bins.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for held in bins.values():
        place = 0
        for offset, length in sorted(held):
            assert offset == place
            place += length
        assert place <= 64
    assert len(bins) <= np.ceil(sum(r.length for r in rows) / 64) * 1.02 + 1
    empty = no_docs.select("doc_id", F.lit(1).alias("length"))
    assert packing.pack(empty).count() == 0


def test_packing_exchanges_choose_from_all_pieces():
    rng = np.random.default_rng(3)
    for _ in range(60):
        sizes = np.r_[rng.integers(1, 30, size=60), rng.integers(20, 400, size=8)]
        bins = packing.Bins(sizes, 4096)
        ours, theirs = [*range(60, 68)], [*range(60)]
        room = int(rng.integers(1, 60))
        bins.items, bins.free = [ours, theirs], [room, 4096 - int(sizes[:60].sum())]
        offers = [0, *sizes[:60]] + [sizes[a] + sizes[b] for a in theirs for b in theirs[:a]]
        best = max(taken - back for back in [0, *sizes[60:]] for taken in offers if taken - back <= room)
        assert bins._exchange(0, 1, bins._offers(1)) == (best > 0)
        assert bins.free[0] == room - best and sorted(bins.items[0] + bins.items[1]) == [*range(68)]
        assert sum(sizes[i] for i in bins.items[0]) == sizes[60:].sum() + best


def test_language_model_counts_and_scores(docs, no_docs, monkeypatch):
    monkeypatch.setattr(bloom_lm, "HOT_WORDS", 30)
    monkeypatch.setattr(bloom_lm, "GROUP_BYTES", 10_000)
    monkeypatch.setattr(bloom_lm, "FILTER_BYTES", 500)
    learn = F.coalesce(F.col("doc_id") % 7 != 2, F.lit(True))
    rows = bloom_lm.score_texts(docs, "text", learn, ["doc_id", "text"]).collect()
    tokens = lambda text: (text or "").encode().lower().split() + [b" "]
    counts: dict = {}
    for row in rows:
        if row.doc_id is None or row.doc_id % 7 != 2:
            for token in tokens(row.text):
                counts[token] = counts.get(token, 0) + 1
    total, kinds = sum(counts.values()), len(counts)
    for row in rows:
        own = tokens(row.text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(sum(np.log10((counts.get(t, 0) + 1) / (total + kinds + 1)) for t in own))
        assert row.score < 0
    assert len(rows) == docs.count()
    assert bloom_lm.score_texts(no_docs, "text", F.lit(True), ["doc_id"]).count() == 0


def test_language_model_scores_do_not_depend_on_the_words_sent(docs, monkeypatch):
    monkeypatch.setattr(bloom_lm, "GROUP_BYTES", 10_000)
    monkeypatch.setattr(bloom_lm, "FILTER_BYTES", 500)
    learn = F.coalesce(F.col("doc_id") % 7 != 2, F.lit(True))
    scores = []
    for words in (30, 1 << 20):
        monkeypatch.setattr(bloom_lm, "HOT_WORDS", words)
        rows = bloom_lm.score_texts(docs, "text", learn, ["doc_id", "text"]).collect()
        scores.append([r.score for r in sorted(rows, key=lambda r: (r.doc_id or -1, r.text or ""))])
    assert scores[0] == pytest.approx(scores[1])


def test_language_model_filter_seldom_finds_unseen_pairs():
    hashes = np.random.default_rng(1).integers(0, 2**64, size=120_000, dtype=np.uint64)
    stored, others = np.sort(hashes[:20_000]), hashes[20_000:]
    table = pa.table({"bucket": pa.array([0], pa.int32()), "hashes": [stored.tobytes()], "counts": [np.ones(20_000, np.uint32).tobytes()]})
    part = bloom_lm.FilterPart({0: bloom_lm._filter_rows(table).column("bits")[0].as_py()}, 1)
    assert (part.counts(stored) >= 1).all() and (part.counts(others) > 0).mean() < 0.03


def test_languages_on_held_out_rows(docs, no_docs):
    model = language_id.learn_languages(docs.where("doc_id % 4 <> 2"), "text", "lang")
    rows = docs.withColumn("l", language_id.identify(F.col("text"), model)).collect()
    held = [r for r in rows if r.doc_id is not None and r.doc_id < 120 and r.doc_id % 4 == 2 and len(r.text) > 40]
    assert np.mean([r.l.language == r.lang for r in held]) > 0.95
    assert {r.l.language for r in rows if r.doc_id in (400, 401, 402)} == {"und"}
    assert all(0 <= r.l.score <= 1 for r in rows)
    assert language_id.learn_languages(no_docs, "text", "lang") is None
    assert docs.select(language_id.identify(F.col("text"), None).alias("l")).where("l.language <> 'und'").count() == 0


def test_workers_free_tables_that_a_task_did_not_use():
    built = []
    ask = lambda: common.worker_table("made up", lambda: built.append(1) or len(built))
    common.drop_idle_tables("first")
    assert [ask(), ask()] == [1, 1]
    common.drop_idle_tables("second")
    assert ask() == 1
    common.drop_idle_tables("third")
    common.drop_idle_tables("third")
    assert "made up" in common._tables
    common.drop_idle_tables("fourth")
    assert "made up" not in common._tables


def test_workers_free_tables_that_refer_to_themselves():
    json = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    common.drop_idle_tables("first")
    table = weakref.ref(common.worker_table("made up", lambda: packing.WordIds(json)))
    common.drop_idle_tables("second")
    assert table() is not None
    common.drop_idle_tables("third")
    assert table() is None


def test_functions_are_given_large_batches_in_slices():
    texts = pa.array([f"{n} made up ".ljust(1000) for n in range(10_000)])
    sizes = []
    same = lambda part: sizes.append(part.nbytes) or part
    assert common._run(same, [texts]) == texts
    assert len(sizes) > 1 and max(sizes) <= common.SLICE_BYTES
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    parts = list(common.small_batches(iter([batch])))
    assert max(part.nbytes for part in parts) <= common.SLICE_BYTES
    assert pa.Table.from_batches(parts).column("text").combine_chunks() == texts
    assert common._run(same, [texts[:0]]) == texts[:0]


def test_removing_repeats_takes_one_worker_a_task(docs):
    plan = repeated_passages.remove_repeats(docs, "text")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_language_model_counts_large_batches_in_slices(monkeypatch):
    texts = [f"made up {n} ".ljust(1000, "x") for n in range(10_000)]
    sizes = []
    monkeypatch.setattr(bloom_lm, "texts_of", lambda column: sizes.append(column.nbytes) or common.texts_of(column))
    counted = pa.Table.from_batches(bloom_lm._count_tokens(1)(iter([pa.RecordBatch.from_pydict({"text": texts})])))
    assert max(sizes) <= common.SLICE_BYTES
    assert sum(np.frombuffer(r["counts"], dtype=np.uint32).sum() for r in counted.to_pylist() if not r["pairs"]) == 50_000


def test_language_model_counts_pairs_within_texts():
    texts = ["a b a", "", "b a"]
    batches = list(bloom_lm._count_tokens(1)(iter([pa.RecordBatch.from_pydict({"text": texts})])))
    hashes, counts = bloom_lm._summed(pa.Table.from_batches(batches).filter(pa.compute.field("pairs")))
    alone = np.concatenate([bloom_lm.pairs_of(bloom_lm.tokens_of(text)) for text in texts])
    assert dict(zip(hashes.tolist(), counts.tolist())) == {h: alone.tolist().count(h) for h in alone.tolist()}


def test_byte_bpe_settles_tokens_below_a_node():
    """States that differ only in tokens without a further effect are one, so new words need fewer."""
    codec = byte_bpe.ByteBpe(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks=codec.transducer.ranks)
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioutnrslé") for _ in range(rng.randint(1, 25))) for _ in range(3000)]
    assert all(codec.encode(word).tolist() == known.encode_ordinary(word) for word in words)
    assert None in {last for ways in codec.transducer.ways[1:] for last, _ in ways}


def test_codewords_differ_in_many_bits():
    for languages in (2, 4, 30):
        codes = language_id.codewords(languages)
        apart = (codes[:, None] != codes[None]).sum(axis=2)[~np.eye(languages, dtype=bool)]
        assert apart.min() >= 3


def test_quality_on_held_out_rows(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, "en", 80) if i % 3 else " ".join(["spam!!"] * 60 + [sentence(rng, "en", 5)]), "en", f"s{i % 5}", None) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, None, None, None), (901, "", None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300)], "doc_id long, label int")
    model = quality.learn_quality(docs, labels)
    scored = docs.withColumn("q", quality.quality_score(F.col("text"), F.col("source"), F.col("lang"), model)).collect()
    assert np.mean([(r.q >= 0.5) == (r.doc_id % 3 > 0) for r in scored if 300 <= r.doc_id < 900]) > 0.95
    assert [r.q for r in scored if r.doc_id >= 900] == [0, 0]
    assert quality.learn_quality(docs, labels.where("label = 1")) is None


def test_quality_shuffles_no_features_to_find_unlabelled_documents(spark, capsys):
    rows = spark.createDataFrame([(1, [1, 2], [3], 7), (2, [2], [4], 8), (2, [2], [4], 8)], "id long, content array<int>, metadata array<int>, print long")
    known = spark.createDataFrame([(1, 1), (3, 0)], "id long, label int").hint("merge")
    models = [quality.Logistic(8), quality.Logistic(8)]
    models[0].bias, models[1].bias = 5.0, -5.0
    found = quality._believed(rows, known, models)
    assert {(r.id, r.view, r.kind, r.belief) for r in found.collect()} == {(2, 0, 1, 5.0), (2, 1, 0, 5.0)}
    found.explain("formatted")
    sent = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sent and not any("content" in columns for columns in sent)


@pytest.mark.parametrize("block", [1000, 4])
def test_similar_texts_match_brute_force(docs, no_docs, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", block)
    rows = docs.select("doc_id", "text").collect()
    near = " ".join(f"w{i}" for i in range(150))
    more = docs.sparkSession.createDataFrame([(1000 + i, near.replace(f"w{9 * i} ", f"x{i} "), None, None, None) for i in range(14)], DOCS)
    both = docs.where("doc_id is not null").union(more)
    rows = both.select("doc_id", "text").collect()
    sets = [set(ngram_join.ngrams(r.text or "").tolist()) for r in rows]
    links = [sum(i != j and bool(a and b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    found = ngram_join.similar_texts(both, "doc_id", "text").collect()
    assert sorted((r.id, r.n_links) for r in found) == sorted((r.doc_id, n) for r, n in zip(rows, links))
    assert {r.class_id for r in found if r.id >= 1000} == {1000}
    kept = ngram_join.keep_one(both, "doc_id", "text")
    assert kept.columns == both.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.class_id for r in found})
    assert ngram_join.similar_texts(no_docs, "doc_id", "text").count() == 0


@pytest.mark.parametrize("length,chunk", [(400, 1 << 18), (40, 500)])
def test_repeated_passages_match_brute_force(docs, no_docs, monkeypatch, length, chunk):
    monkeypatch.setattr(repeated_passages, "CHUNK", chunk)
    monkeypatch.setattr(repeated_passages, "RANGE_SUFFIXES", 50)
    texts = [(r.text or "").encode() for r in docs.collect()]
    seen: dict = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    expected = {}
    for text in texts:
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        if gone.any():
            expected[text] = np.flatnonzero(np.diff(np.r_[0, gone.astype(int), 0])).reshape(-1, 2).tolist()
    found = {bytes(r["data"]): [list(s) for s in r.spans] for r in repeated_passages.repeated_spans(docs, "text", length).collect()}
    assert found == expected
    assert repeated_passages.remove_repeats(docs, "text", length).count() == docs.count()
    assert repeated_passages.repeated_spans(no_docs, "text").count() == 0


@pytest.mark.parametrize("chunk", [1 << 18, 500])
def test_repeated_passages_by_words_match_brute_force(docs, monkeypatch, chunk):
    monkeypatch.setattr(repeated_passages, "CHUNK", chunk)
    monkeypatch.setattr(repeated_passages, "RANGE_SUFFIXES", 50)
    length, words = 40, 5
    texts = [(r.text or "").encode() for r in docs.collect()]
    places = {text: [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)] for text in texts}
    strings = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    runs = Counter(tuple(text[a:b] for a, b in places[text][i:i + words]) for text in texts for i in range(len(places[text]) - words + 1))
    found = {bytes(r["data"]): repeated_passages.from_word_form(bytes(r["data"]), [s.asDict() for s in r.spans], length)
             for r in repeated_passages._found_spans(docs, "text", length, words=True).collect()}
    for text in texts:
        least, most, gone = (np.zeros(len(text), dtype=bool) for _ in range(3))
        own = places[text]
        for i in range(len(own) - words + 1):
            if runs[tuple(text[a:b] for a, b in own[i:i + words])] > 1:
                end = own[i + words][0] if i + words < len(own) else len(text)
                least[own[i][0]:end] = most[own[i][0]:end] = True
        for i in range(len(text) - length + 1):
            if strings[text[i:i + length]] > 1:
                most[i:i + length] = True
                if sum(i <= a and b <= i + length for a, b in own) < words:
                    least[i:i + length] = True
        for span in found.get(text, []):
            gone[span["start"]:span["end"]] = True
        assert not (least & ~gone).any() and not (gone & ~most).any()


def test_pipeline_removes_repeated_passages_of_short_words(spark):
    rng = random.Random(8)
    own = lambda n: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))
    long, short, wide = own(51), own(49), "".join(rng.choices("abcdefgh", k=500))
    assert len(long) < 400
    rest = [own(80) for _ in range(6)]
    texts = [f"{rest[0]} {long} {rest[1]}", f"{rest[2]}\n{long}", f"{rest[3]} {short}", f"{short} {rest[4]}", f"{wide} {rest[5]}", wide, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert kept == {0: f"{rest[0]} {rest[1]}", 1: f"{rest[2]}\n", 2: texts[2], 3: texts[3], 4: f" {rest[5]}", 5: "", 6: None, 7: ""}


def test_merge_of_front_coded_runs():
    rng = random.Random(3)
    runs = [sorted("".join(rng.choices("ab", k=rng.randint(0, 9))).encode() for _ in range(rng.randint(0, 30))) for _ in range(7)]
    merged = list(repeated_passages.merge_runs([repeated_passages.front_code(r) if r else ([], []) for r in runs]))
    strings = [s for _, _, s, _ in merged]
    assert strings == sorted(s for run in runs for s in run)
    assert [n for *_, n in merged][1:] == [len(os.path.commonprefix(p)) for p in zip(strings, strings[1:])]


def test_vector_operators_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 60)
    rng = np.random.default_rng(4)
    points = rng.normal(size=(300, 8))
    points[100:140] = points[0] + 0.05 * rng.normal(size=(40, 8))
    points[200] = points[201] = points[3]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [])]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    whole = usable_vectors(table, "id", "v").withColumn("vector", F.transform("vector", lambda x: F.floor(8 * x).cast("double")))
    found = vector_search.top_k(whole, F.col("id") % 50 == 0, 7).collect()
    numbers = np.vstack([np.floor(8 * points), np.zeros(8)])
    ids = np.array([*range(300), 901])
    for query in range(0, 300, 50):
        scores = numbers @ numbers[query]
        scores[query] = -np.inf
        best = np.lexsort((ids, -scores))[:7]
        own = sorted((r.rank, r.id, r.score) for r in found if r.query_id == query)
        assert own == [(n + 1, ids[b], scores[b]) for n, b in enumerate(best)]

    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = ((unit @ unit.T) >= 0.9).sum(axis=1) - 1
    got = {r.id: r for r in vector_dedup.near_duplicates(table, "id", "v", 0.9).collect()}
    assert len(got) == 305
    assert sum(got[i].n_links for i in range(300)) >= 0.9 * links.sum()
    assert all(got[i].n_links <= links[i] for i in range(300))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))
    assert got[120].component_id == got[0].component_id and not got[120].kept
    empty = table.where("false")
    assert vector_dedup.near_duplicates(empty, "id", "v", 0.9).count() == 0
    assert vector_search.top_k(usable_vectors(empty, "id", "v"), F.lit(True), 3).count() == 0


def test_vector_recall_tells_lost_pairs_and_rare_ones(spark, monkeypatch):
    true = spark.createDataFrame([(i, 100.0 if i < 10 else 1.0) for i in range(20)], "id long, n double")
    links = spark.createDataFrame([(i, 100) for i in range(10)], "id long, links long")
    assert vector_dedup._recall(true, links) == 0
    points = np.random.default_rng(2).normal(size=(300, 16))
    points[299] = points[298] + 1e-4
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, v array<double>")
    for sample in (20_000, 20):
        monkeypatch.setattr(vector_dedup, "SAMPLE", sample)
        found = vector_dedup.near_duplicates(table, "id", "v", 0.99).collect()
        assert len(found) == 300 and found[0].recall >= vector_dedup.LEAST_RECALL
        assert sorted((r.id, r.component_id) for r in found if r.n_links) == [(298, 298), (299, 298)]


def test_planted_vectors_join_nothing(spark):
    turns = 2 * np.pi * np.arange(30) / 30
    table = spark.createDataFrame([(i, [float(np.cos(t)), float(np.sin(t))]) for i, t in enumerate(turns)], "id long, v array<double>")
    planted = vector_dedup.planted_neighbours(np.column_stack([np.cos(turns), np.sin(turns)]), 0.99)
    assert ((planted @ np.vstack([np.cos(turns), np.sin(turns)]) >= 0.99).sum(axis=1) > 1).any()
    found = vector_dedup.near_duplicates(table, "id", "v", 0.99).collect()
    assert len(found) == 30 and all(r.kept and r.n_links == 0 and r.recall >= vector_dedup.LEAST_RECALL for r in found)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {found[i] for i in range(10, 41)} == {10} and {found[i] for i in range(100, 130)} == {100} and 7 not in found


def test_page_text_of_varied_layouts(spark):
    page = """<html><head><title>t</title></head><body><header><h2>Site</h2></header><div class="sidebar"><p>Many other words here</p></div>
    <main><article><header><h1>Title</h1></header><p>One &amp; two<br>three</p><div class="notice">Cookies!</div><form>Sign up</form>
    <aside>Also read</aside><script>var t = "</p>";</script><p>End.<ul><li>a<li>b</ul></article>
    <section id="comments"><article class="comment"><p>A reader says a lot of words</p></article></section></main><footer>&copy;</footer>"""
    assert page_text.main_text(page, {}) == "Title\n\nOne & two three\n\nEnd.\n\na\n\nb"
    cases = [(page,), (None,), ("",), ("a < b &lt;i&gt;",), ("<nav>only a menu</nav>",), ("<p>x" * 2000,)]
    texts = [r.t for r in spark.createDataFrame(cases, "html string").select(page_text.extract_text(F.col("html"), {}).alias("t")).collect()]
    assert texts[1:5] == ["", "", "a < b <i>", ""] and texts[5].count("x") == 2000
    labelled = spark.createDataFrame([(page, "Title\nOne & two\nthree\nEnd.\na\nb")] * 30, "html string, text string")
    weights = page_text.learn_weights(labelled, "html", "text")
    assert page_text.main_text(page, weights).startswith("Title\n\nOne & two three") and weights["tag p"] > weights["tag main"]


@pytest.mark.parametrize("wrapper", ["layout has-sidebar", "container overflow-hidden", "elementor-widget-container"])
@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_page_text_inside_marked_layouts(wrapper, element):
    page = f"""<body><div class="{wrapper}"><div class="menu"><a href="/">Home of many pages</a></div><{element}><p>One two three four five six</p>
    <p>Seven</p></{element}><div class="sidebar"><p>Other words</p></div><div id="comments"><article><p>A reader</p></article></div></div></body>"""
    assert page_text.main_text(page, {}) == "One two three four five six\n\nSeven"


def test_page_text_keeps_topics_that_sound_like_page_parts():
    page = """<body><nav class="site-nav">Home</nav><main><h1 id="search">Search</h1><p>Engines <button>Copy</button>rank pages.</p>
    <h2 id="related-work">Related work</h2><p class="share">Much was written before.</p><section class="market-share"><p>Most people use one.</p>
    </section><div id="search-algorithms"><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p></div>
    <div class="related-posts"><p>Ten more pages to read</p></div><div id="cookie-notice_2"><p>We use cookies</p></div></main></body>"""
    assert page_text.main_text(page, {}).split("\n\n") == [
        "Search", "Engines rank pages.", "Related work", "Much was written before.", "Most people use one.", "So x=2 holds."]
