"""Passages that several documents repeat word for word, found with a sparse suffix array.

A full suffix array has an entry for each word. Here only suffixes that start
at minimisers stay: positions whose next words have the smallest hash in some
window. Two equal passages pick the same positions, so every repeat that is
long enough shares at least one. The suffixes are sorted over the whole corpus
and compared with their neighbours, and each match is extended to the left and
right, word by word. Where many suffixes start alike, the neighbours need not
be those that share most. There, what is still unmatched is also compared by
hashes of whole passages of the least length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crateflow.session import stored

WORD = re.compile(rb"[^ \t\n\v\f\r]+")
MIX = np.uint64(0x9E3779B97F4A7C15)
SUFFIXES = "doc_id long, pos int, key long"
#: A suffix with the first one of another document that starts alike. At the ends of a sorted
#: part, rows of kind "head" lack it still and rows of kind "tail" offer it. Rows of kind "crowd"
#: are suffixes of which three or more start alike.
NEIGHBOURS = "kind string, key long, doc_id long, pos int, from_doc long, from_pos int"


def word_hashes(text: str | None) -> np.ndarray:
    words = text.encode().split() if text else []
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def minimisers(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions to retain and hashes of the words that follow each.

    Any ``min_words`` words in a row hold at least one position, and the choice
    depends on those words alone. Neighbouring positions are no further apart
    than the hashed words reach. Where the same words recur at once, as in one
    word repeated, positions a window apart are enough.
    """
    span = min_words // 2 + 1
    window = min_words - span + 1
    keys = window_hashes(hashes, span)
    if len(keys) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(keys, window)
    at = np.unique(views.argmin(axis=1) + np.arange(len(views)))
    held = keys[at]
    stay = np.concatenate(([True], held[1:] != held[:-1]))
    again, kept = np.flatnonzero(~stay).tolist(), 0
    for k in again:
        if stay[k - 1]:
            kept = at[k - 1]
        # A position can go if the next one is near enough to the last that stayed.
        stay[k] = k + 1 == len(at) or at[k + 1] - kept > window
    return at[stay], held[stay].view(np.int64)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` words in a row."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    keys = np.zeros(n, np.uint64)
    for k in range(size):
        keys = keys * MIX + hashes[k : k + n]
    keys ^= keys >> np.uint64(31)
    return keys * MIX


def _suffixes(min_words: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [minimisers(word_hashes(t.as_py()), min_words) for t in batch.column(1)]
            if not found:
                continue
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            docs = np.repeat(ids, [len(at) for at, _ in found])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(docs, pa.int64()),
                    pa.array(np.concatenate([at for at, _ in found]), pa.int32()),
                    pa.array(np.concatenate([keys for _, keys in found]), pa.int64()),
                ],
                names=["doc_id", "pos", "key"],
            )

    return of


def in_crowd(keys: np.ndarray) -> np.ndarray:
    """Which sorted keys stand three or more times in a row; keys at the ends may go on outside, so they count."""
    same = np.concatenate(([True, True], keys[1:] == keys[:-1], [True, True]))
    three = same[1:] & same[:-1]
    return three[:-2] | three[1:-1] | three[2:]


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compares sorted suffixes with two others of their run of equal keys: the first, and the last of the document before."""
    opening = None  # the key with which this part of the order begins
    # Key, first and latest suffix of the open run; where the latest document begins, and what stood before it.
    key_before, first, latest, previous = None, (0, 0), (0, 0), (0, 0)
    for batch in batches:
        if not len(batch):
            continue
        key, doc, pos = (batch[c].to_numpy() for c in ("key", "doc_id", "pos"))
        if opening is None:
            opening = key[0]
        at = np.arange(len(key))
        same_run = key_before is not None and key_before == key[0]
        new_run = np.concatenate(([not same_run], key[1:] != key[:-1]))
        new_doc = new_run | np.concatenate(([latest[0] != doc[0]], doc[1:] != doc[:-1]))
        run = np.maximum.accumulate(np.where(new_run, at, -1))
        since = np.maximum.accumulate(np.where(new_doc, at, -1))
        open_first, open_previous = run < 0, since < 0
        first_doc, first_pos = (np.where(open_first, f, x[run]) for f, x in zip(first, (doc, pos), strict=True))
        last_doc = np.where(since > 0, doc[since - 1], latest[0])
        last_pos = np.where(since > 0, pos[since - 1], latest[1])
        last_doc, last_pos = np.where(open_previous, previous[0], last_doc), np.where(open_previous, previous[1], last_pos)
        match = first_doc != doc
        head = ~match & (key == opening)
        other = match & (last_doc != first_doc)
        kinds = (
            ("match", match, first_doc, first_pos),
            ("match", other, last_doc, last_pos),
            ("head", head, first_doc, first_pos),
            ("crowd", in_crowd(key), doc, pos),
        )
        for kind, some, from_doc, from_pos in kinds:
            if some.any():
                yield pd.DataFrame({"kind": kind, "key": key[some], "doc_id": doc[some], "pos": pos[some], "from_doc": from_doc[some], "from_pos": from_pos[some]})
        key_before, first, latest, previous = key[-1], (first_doc[-1], first_pos[-1]), (doc[-1], pos[-1]), (last_doc[-1], last_pos[-1])
    if opening is not None:
        yield pd.DataFrame({"kind": ["tail"], "key": [key_before], "doc_id": [first[0]], "pos": [first[1]], "from_doc": [first[0]], "from_pos": [first[1]]})


def matching_suffixes(suffixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc_id, pos, from_doc, from_pos``: suffixes that start like one of a document before theirs.

    Also ``doc_id, pos`` of those of which three or more start alike.
    Sorting by range spreads even a passage that a third of all documents
    hold over many tasks. Where a run of equal suffixes is cut between two
    tasks, the later part finds its first suffix among the ends of the others.
    """
    order = ["key", "doc_id", "pos"]
    found = stored(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_neighbours, NEIGHBOURS), "neighbours")
    ends = found.filter("kind = 'tail'").groupBy("key").agg(F.min(F.struct("from_doc", "from_pos")).alias("first"))
    heads = found.filter("kind = 'head'").select("key", "doc_id", "pos").join(ends, "key").filter("first.from_doc < doc_id")
    matches = found.filter("kind = 'match'").select("doc_id", "pos", "from_doc", "from_pos").unionByName(heads.select("doc_id", "pos", "first.*"))
    return matches, found.filter("kind = 'crowd'").select("doc_id", "pos")


def _chains(matches: DataFrame, span: int) -> DataFrame:
    """Joins matches that continue each other into ``start, end`` with the same text at ``start - shift``."""
    line = Window.partitionBy("doc_id", "from_doc", "shift").orderBy("pos")
    apart = F.coalesce(F.col("pos") - F.lag("pos").over(line) > span, F.lit(True))
    cut = matches.withColumn("shift", F.col("pos") - F.col("from_pos")).withColumn("apart", apart.cast("int"))
    numbered = cut.withColumn("chain", F.sum("apart").over(line))
    ends = numbered.groupBy("doc_id", "from_doc", "shift", "chain").agg(F.min("pos").alias("start"), (F.max("pos") + span).alias("end"))
    return ends.drop("chain")


def _surroundings(docs: DataFrame, chains: DataFrame, reach: int) -> DataFrame:
    """``doc_id, at, before, after``: hashes of up to ``reach`` words on both sides of each place a chain ends."""
    places = [
        chains.select(F.col(doc).alias("doc_id"), (F.col(end) - shift).alias("at"))
        for doc, shift in (("doc_id", F.lit(0)), ("from_doc", F.col("shift")))
        for end in ("start", "end")
    ]
    wanted = places[0].union(places[1]).union(places[2]).union(places[3]).distinct().groupBy("doc_id").agg(F.collect_list("at").alias("places"))

    @F.arrow_udf("array<struct<at: int, before: array<int>, after: array<int>>>")
    def around(texts: pa.Array, places: pa.Array) -> pa.Array:
        ats, sides, offsets = [], ([], []), [0]
        for text, at in zip(texts, places, strict=True):
            words = word_hashes(text.as_py()).astype(np.uint32).view(np.int32)
            at = at.as_py()
            ats.extend(at)
            offsets.append(len(ats))
            sides[0].extend(words[max(0, k - reach) : k][::-1] for k in at)
            sides[1].extend(words[k : k + reach] for k in at)
        lists = [
            pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, side)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *side])))
            for side in sides
        ]
        values = pa.StructArray.from_arrays([pa.array(ats, pa.int32()), *lists], names=["at", "before", "after"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return docs.join(wanted, "doc_id").select("doc_id", F.explode(around("text", "places")).alias("s")).select("doc_id", "s.*")


def _unmatched_windows(docs: DataFrame, crowd: DataFrame, passages: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, pos, key``: passages of ``min_words`` words around the positions of ``crowd``, but none inside ``passages``."""
    reach = min_words - (min_words // 2 + 1)
    places = crowd.groupBy("doc_id").agg(F.collect_set("pos").alias("places"))
    matched = passages.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "end_word")).alias("matched"))

    @F.arrow_udf("array<struct<pos: int, key: long>>")
    def windows(texts: pa.Array, places: pa.Array, matched: pa.Array) -> pa.Array:
        starts, keys, offsets = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [0]
        for text, at, done in zip(texts, places, matched, strict=True):
            found = window_hashes(word_hashes(text.as_py()), min_words)
            asked = np.zeros(len(found), bool)
            for k in at.as_py():
                asked[max(0, k - reach) : k + 1] = True
            for passage in done.as_py() or ():
                asked[passage["start_word"] : max(0, passage["end_word"] - min_words + 1)] = False
            starts.append(np.flatnonzero(asked))
            keys.append(found[asked])
            offsets.append(offsets[-1] + len(starts[-1]))
        columns = [pa.array(np.concatenate(starts), pa.int32()), pa.array(np.concatenate(keys).view(np.int64), pa.int64())]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, names=["pos", "key"]))

    joined = docs.join(places.join(matched, "doc_id", "left"), "doc_id")
    return joined.select("doc_id", F.explode(windows("text", "places", "matched")).alias("w")).select("doc_id", "w.*")


def _common(a: str, b: str) -> Column:
    """How many elements two arrays share from the start on."""
    pairs = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(pairs, F.lit(False))
    return F.when(first == 0, F.size(pairs)).otherwise(first - 1).cast("int")


def _with_choice(rows: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``rows`` with ``chosen``: whether the row has the one text that counts where an ID comes with several."""
    mark = F.xxhash64(text)
    several = rows.groupBy(F.col(doc_id).cast("long").alias("several")).agg(F.min(mark).alias("least"), F.max(mark).alias("most"))
    several = stored(several.filter("least < most").drop("most"), "ids-with-several-texts")
    if several.isEmpty():
        return rows.withColumn("chosen", F.lit(True))
    joined = rows.join(several, F.col(doc_id).cast("long") == F.col("several"), "left")
    return joined.withColumn("chosen", F.col("least").isNull() | (mark == F.col("least"))).drop("several", "least")


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id, start_word, end_word, from_doc_id, from_word``: passages that stand in an earlier document too.

    Documents are ordered by ID. A passage has at least ``min_words`` words,
    equal to those of ``from_doc_id`` from ``from_word`` on; words are runs of
    characters other than ASCII white space. Passages that overlap or touch
    are joined into one row, which names the longest one's origin. Rows with a
    null ID take no part; where an ID comes with several texts, one of them counts. Texts
    that are null or too short hold no passages.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null and text is not null")
    texts = _with_choice(rows, "doc_id", "text").filter("chosen").select("doc_id", "text")
    suffixes = stored(texts.mapInArrow(_suffixes(min_words), SUFFIXES), "suffixes")
    span = min_words // 2 + 1
    matches, crowd = matching_suffixes(suffixes)
    chains = stored(_chains(matches, span), "chains")
    around = stored(_surroundings(texts, chains, min_words).dropDuplicates(["doc_id", "at"]), "surroundings")

    def side(name: str, doc: str, at: Column, column: str) -> tuple[DataFrame, list[Column]]:
        other = around.select(F.col("doc_id").alias(f"{name}_doc"), F.col("at").alias(f"{name}_at"), F.col(column).alias(name))
        return other, [F.col(doc) == F.col(f"{name}_doc"), at == F.col(f"{name}_at")]

    grown = chains
    for name, doc, at, column in (
        ("left", "doc_id", F.col("start"), "before"),
        ("from_left", "from_doc", F.col("start") - F.col("shift"), "before"),
        ("right", "doc_id", F.col("end"), "after"),
        ("from_right", "from_doc", F.col("end") - F.col("shift"), "after"),
    ):
        grown = grown.join(*side(name, doc, at, column)).drop(f"{name}_doc", f"{name}_at")
        if name == "from_left":
            grown = grown.withColumn("start_word", F.col("start") - _common("left", "from_left")).drop("left", "from_left")
    grown = grown.withColumn("end_word", F.col("end") + _common("right", "from_right"))
    columns = ["doc_id", "start_word", "end_word", "from_doc", "shift"]
    passages = stored(grown.filter(F.col("end_word") - F.col("start_word") >= min_words).select(columns), "passages")
    others, _ = matching_suffixes(_unmatched_windows(texts, crowd, passages, min_words))
    more = _chains(others, min_words).withColumnsRenamed({"start": "start_word", "end": "end_word"})
    return _merged(passages.unionByName(more.select(columns)))


def _merged(passages: DataFrame) -> DataFrame:
    """Joins passages of a document that overlap."""
    line = Window.partitionBy("doc_id").orderBy("start_word", F.desc("end_word"), "from_doc", "shift")
    reached = F.max("end_word").over(line.rowsBetween(Window.unboundedPreceding, -1))
    fresh = passages.withColumn("fresh", F.coalesce(F.col("start_word") > reached, F.lit(True)).cast("int"))
    numbered = fresh.withColumn("passage", F.sum("fresh").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    longest = F.max(F.struct(F.col("end_word") - F.col("start_word"), -F.col("from_doc"), F.col("start_word") - F.col("shift"))).alias("longest")
    joined = numbered.groupBy("doc_id", "passage").agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), longest)
    return joined.select("doc_id", "start_word", "end_word", (-F.col("longest.col2")).alias("from_doc_id"), F.col("longest.col3").alias("from_word"))


def cut_words(text: str | None, passages: list | None) -> str | None:
    """``text`` without the words of ``passages``, pairs of a first word and an end."""
    if not text or passages is None or not len(passages):
        return text
    raw = text.encode()
    ends = [*chain.from_iterable(m.span() for m in WORD.finditer(raw))]
    parts, at = [], 0
    for start, end in sorted((p["start_word"], p["end_word"]) for p in passages):
        parts.append(raw[at : ends[2 * start]])
        at = ends[2 * end] if 2 * end < len(ends) else ends[2 * end - 1]
    return b"".join([*parts, raw[at:]]).decode()


def drop_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with each passage of ``repeated_passages`` left only in the first document that holds it.

    All rows stay, also where little text is left. Rows without an ID or a text
    stay as they are, and so do other texts of an ID that comes with several.
    ``n_chars``, if there is such a column, follows the text.
    """
    found = repeated_passages(docs, min_words).groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "end_word")).alias("passages"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, passages: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, p) for t, p in zip(texts, passages, strict=True)], dtype=object)

    # The row travels as one column, so that none of its names can clash.
    rows = _with_choice(docs.select(F.struct("*").alias("row")), "row.doc_id", "row.text")
    joined = rows.join(found, F.when(F.col("chosen"), F.col("row.doc_id").cast("long")) == F.col("doc_id"), "left")
    joined = joined.select("row", "passages", cut("row.text", "passages").alias("left"))
    changed = F.col("passages").isNotNull()
    new = {"text": F.col("left")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("left").cast(docs.schema["n_chars"].dataType)
    return joined.select(*(F.when(changed, new[c]).otherwise(F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))
