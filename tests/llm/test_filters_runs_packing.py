"""The filter audit, periodic runs and packing, against plain versions on small tables made here."""

import os
import random
import zlib
from collections import defaultdict
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crateflow.llm import packing
from crateflow.llm.filter_audit import bit_counts, document_filters, filter_interactions
from crateflow.llm.packing import TOKEN, hilbert_keys, pack_documents, word_encoder
from crateflow.llm.periods import collapse, find_runs, periodic_runs

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, source string"

# ------------------------------------------------------------ filter audit


def test_bit_counts():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 3, 7, 1000):
        words, group = rng.integers(1 << 32, size=n), np.sort(rng.integers(9, size=n) ** 2 // 8)
        want = np.zeros((9, 32), np.int64)
        for w, g in zip(words.tolist(), group.tolist(), strict=True):
            want[g] += [w >> b & 1 for b in range(32)]
        assert (bit_counts(words, group, 9) == want).all()


def plain_audit(rows, filters):
    """``rows`` hold a part, the letters of the filters they fail, and whether they are good."""
    want, shapley = {}, defaultdict(int)
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        for order in permutations(filters):
            left, gone = own, []
            for step, f in enumerate(order, 1):
                removed = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                counts = len(left), len(removed), sum(f in r[1] for r in gone), sum(r[1] == f for r in own), sum(r[2] is True for r in removed)
                want[part, "".join(order), step] = counts
                shapley[part, f] += len(removed)
                gone = gone + removed
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


@pytest.mark.parametrize("filters", ["A", "ABC", "ABCDE"])
def test_audit_matches_applying_filters_in_turn(spark, filters):
    rng = random.Random(1)
    rows = [(rng.choice(["x", "x", "x", "y", "", None]), "".join(f for f in filters if rng.random() < 0.4), rng.choice([True, False, None])) for _ in range(300)]
    table = spark.createDataFrame(rows, "part string, fails string, word boolean")
    failed = {f: F.when(F.col("fails") != "", F.col("fails").contains(f)) for f in filters}
    got = filter_interactions(table, F.col("part"), failed, {"good": F.col("word")}).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == plain_audit(rows, filters)
    assert len(got) == len({tuple(r[:3]) for r in got})
    assert filter_interactions(table.limit(0), F.col("part"), failed, {}).count() == 0
    with pytest.raises(ValueError):
        filter_interactions(table, F.col("part"), {}, {})


def test_document_filters_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(250))
    rows = [(4, long, "a"), (2, long, "b"), (4, long, "a"), (None, long, "a"), (7, None, None), (6, "", "a"), (8, "A#b " * 300, "a")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("digest", F.lit(1)).withColumn("first", F.lit(1))
    labels = spark.createDataFrame([(4, 1, 0), (4, None, 1), (None, 1, 1), (6, 0, 0)], "doc_id long, quality int, toxic int")
    got = sorted((r.doc_id or 0, r.short, r.repetitive, r.capitals, r.symbols, r.copy, r.good, r.toxic) for r in document_filters(docs, labels).collect())
    assert got == [
        (0, False, False, False, False, False, None, None),
        (2, False, False, False, False, False, None, None),
        (4, False, False, False, False, True, True, True),
        (4, False, False, False, False, True, True, True),
        (6, True, False, False, False, False, False, False),
        (7, True, False, False, False, True, None, None),
        (8, False, True, True, True, False, None, None),
    ]


# -------------------------------------------------------------------- runs


def plain_runs(words, min_words, repeats):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start + period >= max(min_words, repeats * period) and i > start:
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("rule", [(6, 4), (4, 2), (9, 3)])
def test_runs_match_all_periods(rule):
    rng = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(0, 4)):
            letters, words = [b"a", b"b", b"c"][: rng.randint(1, 3)], []
            for _ in range(rng.randint(0, 6)):
                unit = rng.choices(letters, k=rng.randint(1, 7))
                words += (unit * rng.randint(1, 8))[: rng.randint(1, 40)]
            texts.append(words)
        assert find_runs(texts, *rule) == [plain_runs(t, *rule) for t in texts]


def test_runs_of_long_texts():
    assert find_runs([[b"a"] * 300_000]) == [[(0, 300_000, 1)]]
    assert find_runs([[b"x", *[b"a", b"b", b"c"] * 50_000]]) == [[(1, 150_000, 3)]]


def test_runs_column(spark):
    rows = [(1, "x " + "go home " * 5 + "go now"), (2, None), (3, ""), (4, "no runs\there"), (4, "a " * 6), (None, "a a " * 6)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(0))
    got = [(r.f.n_words, [tuple(x) for x in r.f.runs], r.f.collapsed) for r in table.select(periodic_runs("text").alias("f")).collect()]
    assert got == [
        (13, [(1, 11, 2)], "x go home now"),
        (0, [], ""),
        (0, [], ""),
        (3, [], "no runs here"),
        (6, [(0, 6, 1)], "a"),
        (6, [(0, 6, 1)], "a a"),
    ]
    assert table.limit(0).select(periodic_runs("text")).count() == 0
    assert collapse([b"a", b"b"], []) == [b"a", b"b"]


# ----------------------------------------------------------------- packing


@pytest.mark.parametrize("dimensions", [2, 3, 4])
def test_hilbert_curve_takes_single_steps(dimensions):
    cells = np.array([*product(range(8), repeat=dimensions)])
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == [*range(len(cells))]
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_words_encode_as_the_library_does():
    # Made up to hold what tokenizers treat in special ways.
    texts = ["a b c", "\x1c\x1dx", "ΑΣ ΣΑΣ. Σ", "İstanbul ǅ", "é Éa", "don't 'S'll''ve", "<|endoftext|> </w> a</w>b", "日本語 12３四½", "😀👍🏽 a😀b", "", " ", "\x00a \x00", "x​ y‍", "ß ẞ ŒUVRE ﬁ"]
    plain = Tokenizer.from_file(TOKENIZER)
    plain.encode_special_tokens = True
    want = [np.array(plain.encode(t, add_special_tokens=False).ids, TOKEN).tobytes() for t in texts]
    assert [*word_encoder(TOKENIZER).encode(texts)] == want


def test_texts_encode_from_arrow_in_small_blocks(monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_BYTES", 40)
    monkeypatch.setattr(packing, "REMEMBERED", 12)
    texts = [None, *(f"Word{i} word{i % 3}, other  {i}" for i in range(50)), None, ""]
    plain = Tokenizer.from_file(TOKENIZER)
    want = [np.array(plain.encode(t or "", add_special_tokens=False).ids, TOKEN).tobytes() for t in texts]
    encoder = packing.WordEncoder(TOKENIZER)
    assert [*encoder.encode(pa.array(texts))] == want
    assert [*encoder.encode(pa.array(texts)[3:9])] == want[3:9]
    assert [*encoder.encode(pa.array([], pa.string()))] == []


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices(["red", "blue", "tree", "engine", "seven"], k=rng.randint(0, 90))) for i in range(200)}
    texts |= {500: None, 501: "", 502: "word " * 9000}
    rows = [*texts.items(), (7, texts[7]), (None, "no number")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("tokens", F.lit("clash")).withColumn("key", F.lit(1))
    got = pack_documents(table, TOKENIZER, 256, 2).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.tokens) == 4 * r.length > 0
        sequences[r.sequence_id].append(r)
        pieces[r.doc_id].append(r)
    for doc_id, text in [*texts.items(), (None, "no number")]:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        copies = 2 if doc_id == 7 else 1
        assert sum(r.length for r in pieces[doc_id]) == copies * len(ids)
        for r in pieces[doc_id]:
            assert [*np.frombuffer(r.tokens, TOKEN)] == ids[r.start : r.start + r.length] and r.doc_tokens == len(ids)
    sizes = []
    for found in sequences.values():
        found.sort(key=lambda r: r.offset)
        assert [r.offset for r in found] == [0, *np.cumsum([r.length for r in found])[:-1]]
        sizes.append(sum(r.length for r in found))
    assert all(s <= 256 and s & (s - 1) == 0 for s in sizes) and sizes.count(256) > len(sizes) / 2
    assert pack_documents(table.limit(0), TOKENIZER).count() == 0
    assert pack_documents(table.filter("doc_id = 501"), TOKENIZER).count() == 0
    with pytest.raises(ValueError):
        pack_documents(table, TOKENIZER, 100)


def test_similar_documents_share_sequences(spark):
    rng = random.Random(3)
    topics = [[f"{a}{b}" for b in ("ing", "er", "ly", "ness", "ed")] for a in ("cook", "drive", "sing", "paint")]
    rows = [(i, " ".join(rng.choices(topics[i % 4], k=60))) for i in range(400)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER, 1024).collect()
    sequences = defaultdict(set)
    for r in got:
        sequences[r.sequence_id].add(r.doc_id % 4)
    assert sum(map(len, sequences.values())) < 2 * len(sequences)
    assert zlib.crc32(b"".join(r.tokens for r in sorted(got, key=lambda r: (r.doc_id, r.start)))) == zlib.crc32(
        b"".join(word_encoder(TOKENIZER).encode([t for _, t in rows]))
    )
