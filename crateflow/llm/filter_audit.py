"""How filters interact: what each removes in every order, from one pass over the documents.

With k filters there are 2**k subsets to apply. A document's truth table has a
bit for each subset, set where the document survives it, so a document is one
word of at most 32 bits. Adding up the words bit by bit gives the survivors of
every subset at once, and any order of filters is a path through these counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crateflow.session import stored

#: Filters whose subsets fit in a word of 32 bits.
MOST_FILTERS = 5
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = frozenset("#$%&*|")


def survival_word(failed: list[Column]) -> Column:
    """A word whose bit s tells whether a document survives the subset s of filters.

    Bit f of s stands for filter f. Failing a filter clears the subsets that hold it.
    """
    subsets = range(1 << len(failed))
    everything = (1 << len(subsets)) - 1
    without = [sum(1 << s for s in subsets if not s >> f & 1) for f in range(len(failed))]
    kept = [F.when(F.coalesce(c, F.lit(False)), F.lit(w)).otherwise(F.lit(everything)) for c, w in zip(failed, without, strict=True)]
    return reduce(Column.bitwiseAND, [k.cast("long") for k in kept])


def bit_counts(words: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """How many words of each group have each of the 32 bits set.

    ``group`` is sorted. Carry-save adders turn three words of a group into a
    word of sums and one of carries, which counts double, until no group has
    more than two words of a weight. Only those are taken apart into bits.
    """
    counts = np.zeros((groups, 32), np.int64)
    words = words.astype("<u4")
    weight = 1
    while len(words):
        carried, carried_group = [], []
        while len(words):
            first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            place = np.arange(len(words)) - np.repeat(first, np.diff(np.append(first, len(words))))
            if place.max() < 2:
                break
            heads = np.flatnonzero(place % 3 == 0)
            sums, carries = words[heads], np.zeros(len(heads), "<u4")
            for step in (1, 2):
                at = np.minimum(heads + step, len(words) - 1)
                other = np.where((heads + step < len(words)) & (group[at] == group[heads]), words[at], 0).astype("<u4")
                carries |= sums & other
                sums = sums ^ other
            words, group = sums, group[heads]
            some = carries != 0
            carried.append(carries[some])
            carried_group.append(group[some])
        bits = np.unpackbits(words.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
        np.add.at(counts, group, weight * bits.astype(np.int64))
        weight *= 2
        words = np.concatenate([np.zeros(0, "<u4"), *carried])
        group = np.concatenate([np.zeros(0, np.int64), *carried_group])
        order = np.argsort(group, kind="stable")
        words, group = words[order], group[order]
    return counts


def _survivors(subsets: int, labels: list[str]):
    """Per batch, part and subset: the survivors, all and by label."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column("part").dictionary_encode()
            code = part.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            words = batch.column("word").to_numpy(zero_copy_only=False)
            kinds = [np.ones(len(words), bool), *(batch.column(c).to_numpy(zero_copy_only=False).astype(bool) for c in labels)]
            group = np.concatenate([code[k] * len(kinds) + n for n, k in enumerate(kinds)])
            order = np.argsort(group, kind="stable")
            parts = len(part.dictionary)
            counts = bit_counts(np.concatenate([words[k] for k in kinds])[order], group[order], parts * len(kinds))
            counts = counts[:, :subsets].reshape(parts, len(kinds), subsets)
            yield pa.RecordBatch.from_arrays(
                [
                    part.dictionary.take(pa.array(np.repeat(np.arange(parts), subsets))),
                    pa.array(np.tile(np.arange(subsets, dtype=np.int32), parts)),
                    *(pa.array(counts[:, n].ravel()) for n in range(len(kinds))),
                ],
                names=["part", "subset", "survivors", *labels],
            )

    return of


def order_effects(survivors: np.ndarray, by_label: dict[str, np.ndarray], names: list[str]) -> pd.DataFrame:
    """What each step of each order of filters does, from the survivors of every subset."""
    filters = len(names)
    orders = np.array([*permutations(range(filters))], np.int64)
    now = orders.ravel()
    bit = 1 << now
    after = np.cumsum(1 << orders, axis=1).ravel()
    before = after - bit
    removed = survivors[before] - survivors[after]
    everything = (1 << filters) - 1
    total = np.zeros(filters, np.int64)
    np.add.at(total, now, removed)
    return pd.DataFrame(
        {
            "filter_order": np.repeat(["".join(names[f] for f in o) for o in orders], filters),
            "step": np.tile(np.arange(1, filters + 1, dtype=np.int32), len(orders)),
            "kept": survivors[after],
            "removed": removed,
            "redundant": survivors[0] - survivors[bit] - removed,
            "unique_fails": survivors[everything - bit] - survivors[everything],
            **{f"{label}_lost": n[before] - n[after] for label, n in by_label.items()},
            "shapley": total[now],
        }
    )


def filter_interactions(docs: DataFrame, part: Column, failed: dict[str, Column], labels: dict[str, Column]) -> DataFrame:
    """What up to five filters remove from each part of ``docs``, in every order.

    ``failed`` names the filters by a letter each and tells which rows fail
    them; ``labels`` names marks to follow. Null counts as not failing and as
    not marked; a null part is a part of its own. Returns a row for each part,
    ``filter_order`` and ``step``, the place of a filter in that order:

    * ``kept`` rows after this step and those it ``removed``;
    * ``redundant``: rows that fail the filter but were gone already;
    * ``unique_fails``: rows that fail this filter alone;
    * ``<label>_lost``: removed rows with that mark;
    * ``shapley``: rows the filter removes, summed over all orders.

    Every row of ``docs`` counts, repeated ones too. Without rows there are no
    parts, and the result is empty.
    """
    if not 1 <= len(failed) <= MOST_FILTERS:
        raise ValueError(f"give 1 to {MOST_FILTERS} filters")
    names, subsets = list(labels), 1 << len(failed)
    words = docs.select(
        part.cast("string").alias("part"),
        survival_word(list(failed.values())).alias("word"),
        *(F.coalesce(c, F.lit(False)).alias(n) for n, c in labels.items()),
    )
    # A dictionary has no entry for null, so null parts travel under a flag.
    words = words.select(F.concat(F.when(F.col("part").isNull(), "0").otherwise("1"), F.coalesce("part", F.lit(""))).alias("part"), "word", *names)
    kinds = ["survivors", *names]
    schema = f"part string, subset int, {', '.join(f'`{k}` long' for k in kinds)}"
    counted = words.mapInArrow(_survivors(subsets, names), schema).groupBy("part", "subset").agg(*(F.sum(k).alias(k) for k in kinds))
    tables = counted.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("subset", *kinds))).alias("counts"))
    letters = list(failed)

    def effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, counts in zip(batch["part"], batch["counts"], strict=True):
                n = {k: np.array([c[k] for c in counts], np.int64) for k in kinds}
                rows = order_effects(n["survivors"], {k: n[k] for k in names}, letters)
                rows.insert(0, "part", key[1:] if key[0] == "1" else None)
                yield rows

    counts = ["kept", "removed", "redundant", "unique_fails", *(f"{n}_lost" for n in names), "shapley"]
    return tables.mapInPandas(effects, f"part string, filter_order string, step int, {', '.join(f'`{c}` long' for c in counts)}")


def text_failures(text: str | Column) -> Column:
    """Which plain text rules a text fails: ``short``, ``repetitive``, ``capitals`` and ``symbols``.

    Short: under 200 words. Repetitive: distinct words are under half of all.
    Capitals: A to Z make up over 2 % of the characters. Symbols: it holds any
    of ``#$%&*|``. Words end at ASCII white space; a null text is empty.
    """

    @F.arrow_udf("struct<short: boolean, repetitive: boolean, capitals: boolean, symbols: boolean>")
    def of(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            text = text or ""
            raw = text.encode()
            words = raw.split()
            capitals = len(raw) - len(raw.translate(None, CAPITALS))
            rows.append((len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(text), not SYMBOLS.isdisjoint(text)))
        columns = [pa.array(c, pa.bool_()) for c in zip(*rows, strict=True)] or [pa.array([], pa.bool_())] * 4
        return pa.StructArray.from_arrays(columns, names=["short", "repetitive", "capitals", "symbols"])

    return of(text)


def document_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, source`` with the text rules each document fails, ``copy`` and its labels ``good`` and ``toxic``.

    ``copy`` marks texts that a document with a smaller ID holds too; a null
    text equals an empty one. A null ID is not larger than any, so its row is
    never a copy. Where ``labels`` repeats an ID, any of its rows can mark it.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", text_failures("text").alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest"))
    rows = stored(rows.select("doc_id", "source", "fails.*", "digest"), "text-rules")
    # Joined by ID as well, so that the copies of one text spread over all tasks.
    first = rows.filter("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    joined = rows.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
    return joined.withColumn("copy", F.col("first").isNull() & F.col("doc_id").isNotNull()).drop("first", "digest")
