"""Operators that compare documents, pages or vectors with each other, against plain versions."""

import base64
import gzip
import hashlib
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crateflow.llm.mixing import DOMAINS, copies, fit_rates, mix, mixing_rates
from crateflow.llm.nearest import fitting_hash, nearest_neighbours
from crateflow.llm.repeats import cut_words, drop_repeats, minimisers, repeated_passages
from crateflow.llm.sharding import balanced_shards
from crateflow.llm.warc import HIDDEN, derive_records, page_fields, page_text, write_warc


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return lambda name, scale="sf0.01": spark.read.parquet(str(data_dir / scale / f"{name}.parquet"))


# ----------------------------------------------------------------- vectors


@pytest.mark.parametrize("sizes", [{}, {"bucket_rows": 10}])
def test_nearest_recall(tables, sizes):
    """Also where the probes reach only some of the buckets."""
    table = tables("embeddings", "sf0.1")
    rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).toPandas()
    vectors, ids = np.stack(rows["v"]), rows["vec_id"].to_numpy()
    got = defaultdict(list)
    for r in nearest_neighbours(table, **sizes).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    hits = wanted = 0
    for at in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[at]
        scores[at] = -np.inf
        best = np.lexsort((ids, -scores))[:20]
        found = got[ids[at]]
        assert len(found) == 20 and [s for _, s in found] == sorted((s for _, s in found), reverse=True)
        hits += len({*ids[best]} & {v for v, _ in found})
        wanted += 20
    assert hits >= 0.9 * wanted


def test_buckets_grow_until_queries_find_enough(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(250, 16)), 40, axis=0) + 0.35 * rng.normal(size=(10000, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<double>").cache()
    longest = float(np.linalg.norm(vectors, axis=1).max())
    hashing = fitting_hash(rows, rows.filter("vec_id % 20 = 0"), 20, 16, longest, tables=6, probes=12, bucket_rows=10, recall=0.95)
    asked = np.arange(10, 10000, 100)
    scores = vectors[asked] @ vectors.T
    scores[np.arange(100), asked] = -np.inf
    filed = hashing.buckets(vectors, False)
    met = np.stack([(probed == filed).any(axis=(1, 2)) for probed in hashing.buckets(vectors[asked], True, 12)])
    assert np.take_along_axis(met, np.argsort(-scores, axis=1)[:, :20], axis=1).mean() >= 0.9 and met.mean() < 0.5


def test_nearest_of_odd_vectors(spark):
    rows = [(i, [1.0, float(i % 3)]) for i in range(60)]
    rows += [(100, None), (120, [0.0, 0.0]), (140, [float("nan"), 1.0]), (160, [None, 1.0]), (180, [float("inf"), 1.0]), (None, [1.0, 1.0]), (0, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("bucket", F.lit("clash"))
    got = defaultdict(list)
    for r in nearest_neighbours(table).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert {*got} == {0, 20, 40}
    for query, found in got.items():
        score = {i: 1.0 + (i % 3) * (query % 3) for i in range(60) if i != query}
        assert found == sorted(score.items(), key=lambda x: (-x[1], x[0]))[:20]
    assert nearest_neighbours(table.limit(0)).count() == 0
    assert nearest_neighbours(table.filter("vec_id in (0, 1)").distinct()).count() == 1


def test_short_vector_among_many(spark):
    rows = [(i, [1.0, float(i % 7), float(i)]) for i in range(1, 500)] + [(1000, [1.0, 2.0]), (1001, [3.0, 1.0])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert Counter(r.query_id for r in got) == {**dict.fromkeys(range(20, 500, 20), 20), 1000: 1}
    assert [(r.vec_id, r.score) for r in got if r.query_id == 1000] == [(1001, 5.0)]


# ------------------------------------------------------- repeated passages


def plain_repeats(texts, n):
    """Per document the words inside windows of ``n`` words that an earlier document holds."""
    first = {}
    for doc, text in sorted(texts.items()):
        words = text.split()
        for i in range(len(words) - n + 1):
            first.setdefault(tuple(words[i : i + n]), doc)
    out = {}
    for doc, text in texts.items():
        words = text.split()
        covered = {i + k for i in range(len(words) - n + 1) if first[tuple(words[i : i + n])] < doc for k in range(n)}
        if covered:
            out[doc] = covered
    return out


def test_repeats_in_documents(tables):
    docs = tables("documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    want, got = plain_repeats(texts, 50), defaultdict(set)
    for r in repeated_passages(docs).collect():
        got[r.doc_id].update(range(r.start_word, r.end_word))
        assert r.from_doc_id < r.doc_id and r.end_word - r.start_word >= 50
    assert want and dict(got) == want


def test_planted_repeats(spark):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passages = [words(n) for n in (49, 50, 51, 75, 400)] + [["same"] * 120, ["tick", "tock"] * 60]
    rows, texts = [], {}
    for doc in range(60):
        text = " ".join(words(30) + passages[doc % 7] + words(30) + passages[(doc * 3 + 1) % 7] + words(5))
        rows.append((doc, text, len(text)))
        texts[doc] = text
    docs = spark.createDataFrame(rows + [(70, None, 0), (71, "", 0), (None, "no id", 5)], "doc_id long, text string, n_chars long")
    got = defaultdict(set)
    for r in repeated_passages(docs).collect():
        got[r.doc_id].update(range(r.start_word, r.end_word))
    assert dict(got) == plain_repeats(texts, 50)
    rest = drop_repeats(docs)
    assert rest.columns == docs.columns
    left = {r.doc_id: r for r in rest.collect()}
    assert len(left) == 63 and left[70].text is None and left[71].text == ""
    assert all(r.n_chars == len(r.text) for r in left.values() if r.text)
    assert repeated_passages(spark.createDataFrame([(r.doc_id, r.text) for r in left.values()], "doc_id long, text string")).isEmpty()
    assert repeated_passages(docs.limit(0)).isEmpty()


def test_repeats_among_many_that_share_a_part(spark):
    """Two documents share 50 to 60 words, of which many others hold 40."""
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randrange(100000)}" for _ in range(n)]
    common, texts = words(40), {}
    pairs = []
    for size in (50, 51, 55, 60) * 10:
        left = rng.randrange(size - 39)
        pairs += [words(left) + common + words(size - 40 - left)] * 2
    rng.shuffle(pairs)
    for doc, passage in enumerate(pairs):
        texts[doc] = " ".join(words(30) + passage + words(30))
    got = defaultdict(set)
    for r in repeated_passages(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect():
        got[r.doc_id].update(range(r.start_word, r.end_word))
    want = plain_repeats(texts, 50)
    assert len(want) == 40 and dict(got) == want


def test_cut_words():
    text = " a b\n\nc  d e "
    assert cut_words(text, [{"start_word": 1, "end_word": 3}]) == " a d e "
    assert cut_words(text, [{"start_word": 0, "end_word": 5}]) == "  "
    assert cut_words(text, None) == text and cut_words(None, None) is None


# ------------------------------------------------------------------ mixing


def test_rates_reach_targets(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(3000):
        kind = rng.choices(range(3), (6, 3, 1))[0]
        shares = [0.05, 0.05, 0.05]
        shares[kind] = 0.9
        rows.append((float(rng.randrange(10, 900)), shares))
    table = spark.createDataFrame(rows, "mass double, shares array<double>").cache()
    plan = fit_rates(table, dict(zip(DOMAINS, (0.5, 0.3, 0.2), strict=True)))
    reached = [table.agg(F.sum(plan.rate() * F.col("mass") * F.col("shares")[k])).first()[0] for k in range(3)]
    assert reached == pytest.approx(plan.targets, rel=0.02)
    assert table.filter(plan.rate() < 0).isEmpty()


def test_rare_domains_reach_targets(spark):
    """Half a percent of the text is toxic."""
    kinds = [2 if i % 200 == 0 else 1 if i % 10 == 1 else 0 for i in range(4000)]
    rows = [(100.0, kind, [0.98 if k == kind else 0.001 if k == 2 else 0.01 for k in range(3)]) for kind in kinds]
    table = spark.createDataFrame(rows, "mass double, kind int, shares array<double>").cache()
    rates = {r.kind: (r.low, r.high) for r in table.groupBy("kind").agg(*_range(fit_rates(table, {"good": 1.0}).rate())).collect()}
    assert rates == {0: (1.0, 1.0), 1: (0.0, 0.0), 2: (0.0, 0.0)}
    for toxic in (0.002, 0.02):
        plan = fit_rates(table, {"good": 0.9, "poor": 0.1 - toxic, "toxic": toxic})
        used = [table.agg(F.sum(plan.rate() * F.col("mass") * F.col("shares")[k])).first()[0] for k in range(3)]
        assert [u / sum(used) for u in used] == pytest.approx([0.9, 0.1 - toxic, toxic], rel=0.01)
    with pytest.raises(ValueError, match="targets"):
        fit_rates(table.filter("kind = 0"), {"good": 0.5, "toxic": 0.5})


def _range(column):
    return F.min(column).alias("low"), F.max(column).alias("high")


def test_copies_keep_the_mean_rate(spark):
    for rate in (0.08, 0.9, 1.0, 1.13, 2.5):
        low, high, mean = spark.range(20000).select(copies(F.lit(rate), F.col("id")).alias("n")).agg(F.min("n"), F.max("n"), F.avg("n")).first()
        assert (low, high) == (int(rate), int(rate) + (rate != 1.0)) and mean == pytest.approx(rate, abs=0.015)


def test_mix_drops_toxic_and_keeps_clean(tables):
    docs, labels = tables("documents", "sf0.1"), tables("labels", "sf0.1")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0
    kept = mix(docs.join(labels.filter("quality = 1"), "doc_id", "left_semi"), labels.filter(~held_out), {"good": 1.0})
    assert kept.columns == docs.columns
    times = Counter(r.doc_id for r in kept.select("doc_id").collect())
    # In other languages no word tells toxic texts from clean ones.
    judged = labels.filter(held_out).filter("quality = 1").join(docs.filter("lang = 'en'"), "doc_id", "left_semi").collect()
    clean, toxic = [[r.doc_id for r in judged if r.toxic == t] for t in (0, 1)]
    assert sum(times[d] > 0 for d in clean) >= 0.97 * len(clean)
    assert sum(times[d] == 0 for d in toxic) >= 0.9 * len(toxic)


def test_mixing_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "some words", "x"), (None, "more", None)], "doc_id long, text string, mass string")
    labels = spark.createDataFrame([(1, 1, 0), (None, 0, 0), (2, None, None)], "doc_id long, quality int, toxic int")
    assert mixing_rates(docs, labels, {"good": 1.0}).count() == 4
    assert mix(docs, labels, {"good": 1.0}).count() == 4
    for weights in ({"good": 1.0}, {"good": 0.85, "poor": 0.14, "toxic": 0.01}):
        assert [r.rate for r in mixing_rates(docs, labels.limit(0), weights).collect()] == [1.0] * 4
    assert mix(docs.limit(0), labels, {"good": 1.0}).count() == 0


# ------------------------------------------------------------------ shards


def check_shards(rows, shards):
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.get(s, 0) for s in range(shards)) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))


def test_shards_are_even_and_keep_copies_together(tables):
    docs = tables("documents", "sf0.1")
    rows = balanced_shards(docs).collect()
    assert len(rows) == docs.count()
    check_shards(rows, 40)
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    where = defaultdict(list)
    for r in rows:
        assert r.size == len(texts[r.doc_id].encode()) + 16
        where[texts[r.doc_id]].append(r.shard)
    copies = [s for s in where.values() if len(s) > 1]
    assert copies and sum(len({*s}) == 1 for s in copies) >= 0.98 * len(copies)


def test_shards_of_odd_rows(spark):
    rows = [(i, "hot") for i in range(100)] + [(i, None) for i in range(100, 130)] + [(i, f"t{i // 3}") for i in range(130, 250)] + [(5, "hot"), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("clash"))
    got = balanced_shards(docs, shards=7).collect()
    assert len(got) == len(rows)
    check_shards(got, 7)
    assert len({r.shard for r in got if r.doc_id is not None and r.doc_id < 100}) <= 5
    few = balanced_shards(docs.limit(3), shards=7).collect()
    assert len(few) == 3
    check_shards(few, 7)
    assert balanced_shards(docs.limit(0), shards=7).count() == 0


# -------------------------------------------------------------------- WARC


def test_records_refer_to_their_response(spark, tmp_path):
    page = '<html lang="de"><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no --><p>Hello <b>big</b><p>world<script>x("</p>")</script><a href="/c">C</a></body></html>'
    rows = [(1, "http://x.example/a b", page, 1), (2, None, None, 2), (2, None, None, 2), (None, "http://y.example/", "", 3), (4, "http://[bad", '<a href="http://[worse">w', 4)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, block int")
    records = derive_records(pages, "2024-05-06T07:08:09Z")
    got = records.collect()
    assert Counter(r.record_type for r in got) == {"metadata": 5, "conversion": 5}
    meta, text = [r for r in got if r.page_id == 1]
    assert meta.refers_to == text.refers_to and meta.record_id != text.record_id
    assert meta.target_uri == "http://x.example/a%20b" and text.warc_date == "2024-05-06T07:08:09Z"
    assert text.block == "Hello big\nworldC"
    assert meta.block == "title: A & B\r\nlanguage: de\r\noutlink: http://x.example/c L a/@href\r\n"
    sha1 = lambda s: "sha1:" + base64.b32encode(hashlib.sha1(s.encode()).digest()).decode()
    assert text.source_payload_digest == sha1(page)
    assert all(r.block_digest == sha1(r.block) and r.content_length == len(r.block.encode()) for r in got)

    write_warc(records.coalesce(1), str(tmp_path / "warc"))
    (file,) = (tmp_path / "warc").glob("*.gz")
    data, found = gzip.open(file).read(), []
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        found.append((fields["WARC-Record-ID"], data[:size].decode()))
        assert data[size : size + 4] == b"\r\n\r\n"
        data = data[size + 4 :]
    assert sorted(found) == sorted((r.record_id, r.block) for r in got)
    assert derive_records(pages.limit(0), "2024-05-06T07:08:09Z").count() == 0


def test_unclosed_markup():
    assert page_text("a <b>c</b> <3 d") == "a c <3 d"


def test_text_after_a_head_without_end():
    for start in ("<head>", "<html><head>", "", "<html>"):
        assert page_text(f'{start}<title>T</title><meta charset="utf-8"><link href="x"><p>All the <b>text</b>') == "All the text"
    assert page_text("<head><title>T</title><body>Text") == page_text("<head><title>T</title></head>Text") == "Text"
    assert page_text("<head><title>T<p>Text") == "Text"


@pytest.mark.parametrize("markup", ["<a ", "<head ", "<title>", "<title ", "<html ", "<!-- ", "<script>", "<p ", "<a href=", "<a href='"])
def test_broken_markup_takes_no_longer(markup):
    page = markup * (1_000_000 // len(markup))
    for text in (page, page + ">"):
        start = time.process_time()
        shown = HIDDEN.sub("", text)
        page_text(shown), page_fields(shown, "http://a.example/")
        assert time.process_time() - start < 5


def test_links_with_brackets():
    page = "<html class=x lang=en><a title='a<b' href=\"/x>y\">t</a><a name=z>u</a><a href=w"
    assert page_fields(page, "http://a.example/") == "language: en\r\noutlink: http://a.example/x>y L a/@href\r\n"


def test_every_window_holds_a_retained_position():
    rng = np.random.default_rng(0)
    for period in range(1, 41):
        unit = rng.integers(1 << 60, size=period, dtype=np.uint64)
        at, _ = minimisers(np.concatenate([np.tile(unit, 20), rng.integers(1 << 60, size=70, dtype=np.uint64), np.tile(unit, 9)]), 50)
        assert np.diff(at).max() <= 25 and at[0] <= 24, period


def test_repeats_where_an_id_has_several_texts(spark):
    words = [f"w{i}" for i in range(400)]
    shared = " ".join(words[:60])
    rows = [(1, shared), (2, f"x {shared} y"), (2, "short"), (2, "short"), (3, None), (None, shared), (4, f"{shared} z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"passages": F.lit(1), "chosen": F.lit(2), "row": F.lit(3), "n_chars": F.length("text")})
    out = drop_repeats(docs)
    assert out.columns == docs.columns
    got = sorted((r.doc_id or 0, r.text or "") for r in out.collect())
    assert len(got) == 7 and (0, shared) in got and (1, shared) in got and (4, "z") in got and got.count((2, "short")) == 2
    assert drop_repeats(docs.limit(0)).count() == 0
