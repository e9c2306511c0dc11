"""Runs: stretches of text in which the same few words come again and again.

A run with period q is a pair of equal stretches q words apart that neither
the word before nor the word after can extend: a maximal pair. Maximal pairs
are read off the tree of LCP intervals, the groups of suffixes that share their
first words. Going up the tree, two groups merge into one that shares less, and
new pairs arise between them. Each position carries the word to its left as its
class, and only positions of different classes make a pair. A pair that lies
close enough together for what it shares is a run as it stands.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words that are searched together; a longer text is searched alone.
BLOCK_WORDS = 1 << 17
MIX = np.uint64(0x9E3779B97F4A7C15)


def _recurring(words: np.ndarray, doc: np.ndarray, size: int) -> np.ndarray:
    """Positions whose next ``size`` words stand elsewhere in the same document too, and perhaps a few others."""
    n = len(words) - size + 1
    keys = doc[:n].astype(np.uint64) * MIX
    for k in range(size):
        keys = (keys ^ words[k : k + n].astype(np.uint64)) * MIX
        keys ^= keys >> np.uint64(29)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    return np.sort(order[np.concatenate(([False], same)) | np.concatenate((same, [False]))])


def _sorted_suffixes(words: np.ndarray, doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share ``size`` words or more with another of their document, in order, and where a new such group begins.

    They are sorted by their first ``size`` words, then by twice as many, and
    so on. Only suffixes that are still equal to others take part in a step.
    """
    some = _recurring(words, doc, size)
    # What follows a shared stretch is compared too.
    some = np.union1d(some, some + size)
    some = some[some <= len(words) - size]
    columns = [doc[some], *(words[some + k] for k in range(size))]
    order = np.lexsort(columns[::-1])
    at = some[order]
    fresh = np.ones(len(at), bool)
    fresh[1:] = np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)
    rank = np.full(len(words) + 1, -1, np.int64)
    rank[at] = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
    group = rank[at]
    tied = ~(fresh & np.append(fresh[1:], True))
    shared = tied.copy()
    reach = size
    while tied.any():
        slots = np.flatnonzero(tied)
        here = at[slots]
        first, second = rank[here], rank[here + reach]
        order = np.lexsort((second, first))
        at[slots] = here = here[order]
        first, second = first[order], second[order]
        new = np.ones(len(here), bool)
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        rank[here] = slots[np.maximum.accumulate(np.where(new, np.arange(len(here)), 0))]
        tied[slots] = ~(new & np.append(new[1:], True))
        reach *= 2
    begins = np.ones(len(at), bool)
    begins[1:] = group[1:] != group[:-1]
    return at[shared], begins[shared]


def _common_prefixes(words: list[int], suffixes: np.ndarray, begins: np.ndarray) -> list[int]:
    """How many words each suffix shares with the one before it in order; 0 where a group begins.

    The suffix that starts a word later shares at most one word less, so no word is compared again.
    """
    before = np.where(begins, -1, np.concatenate(([-1], suffixes[:-1])))
    order = np.argsort(suffixes)
    shared, last, held = [0] * len(suffixes), -2, 0
    for slot, at, other in zip(order.tolist(), suffixes[order].tolist(), before[order].tolist(), strict=True):
        held = held - 1 if at == last + 1 and held else 0
        last = at
        if other < 0:
            held = 0
            continue
        while words[at + held] == words[other + held]:
            held += 1
        shared[slot] = held
    return shared


def _close_pairs(words: list[int], suffixes: list[int], shared: list[int], min_words: int, repeats: int) -> dict[tuple[int, int], int]:
    """The runs ``(start, end): period``, from a walk up the tree of LCP intervals."""
    runs: dict[tuple[int, int], int] = {}

    def meet(i: int, j: int, common: int) -> None:
        period = j - i
        if (repeats - 1) * period <= common and period + common >= min_words and words[i - 1] != words[j - 1]:
            # Multiples of a period give pairs with the same ends.
            ends = (i, j + common)
            runs[ends] = min(period, runs.get(ends, period))

    def merge(some: list[int], others: list[int], common: int) -> list[int]:
        if len(some) < len(others):
            some, others = others, some
        for at in others:
            k = bisect_left(some, at)
            if k < len(some):
                meet(at, some[k], common)
            if k:
                meet(some[k - 1], at, common)
        if len(others) == 1:
            some.insert(k, at)
        else:
            some += others
            some.sort()
        return some

    # Intervals that are still open: positions in text order, and what they share with the interval before.
    links, intervals = [], []
    for at, common in zip([*suffixes, -1], [*shared, 0], strict=True):
        while links and links[-1] > common:
            last = intervals.pop()
            intervals[-1] = merge(intervals[-1], last, links.pop())
        if not common:
            links.clear()
            intervals.clear()
        links.append(common)
        intervals.append([at])
    return runs


def find_runs(texts: list[list[bytes]], min_words: int = 6, repeats: int = 4) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of every run of each text, a list of words, by start and period.

    A run has its smallest period, at least ``min_words`` words and
    ``repeats`` periods, two or more, and can't be extended.
    """
    least = min(max(min_words, repeats * q) - q for q in range(1, min_words + 1))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not texts:
        return found
    codes: dict[bytes, int] = defaultdict(count(1).__next__)
    # Each text ends with a number of its own, so nothing continues past it; the last end is long enough to be hashed.
    ends = np.cumsum([len(t) + 1 for t in texts])
    words = -np.arange(1, ends[-1] + least)
    for text, end in zip(texts, ends.tolist(), strict=True):
        words[end - len(text) - 1 : end - 1] = np.fromiter(map(codes.__getitem__, text), np.int64, len(text))
    doc = np.repeat(np.arange(len(texts) + 1), np.diff(np.concatenate(([0], ends, [len(words)]))))
    suffixes, begins = _sorted_suffixes(words, doc, least)
    if len(suffixes):
        listed = words.tolist()
        runs = _close_pairs(listed, suffixes.tolist(), _common_prefixes(listed, suffixes, begins), min_words, repeats)
        for (start, end), period in runs.items():
            n = int(doc[start])
            found[n].append((start - int(ends[n]) + len(texts[n]) + 1, end - start, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with one period left of each run."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[k] for k in np.flatnonzero(kept)]


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    block, size = [], 0
    for text in texts:
        words = (text.as_py() or "").encode().split()
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words)
    if block:
        yield block


def periodic_runs(text: str | Column, min_words: int = 6, repeats: int = 4) -> Column:
    """The runs of a text, and the text with one period left of each.

    A struct of ``n_words``, ``runs``, an array of ``start, length, period`` in
    words, and ``collapsed``, whose words are joined by one space. Words end at
    ASCII white space. A null text holds no words, no runs, and collapses to an
    empty one. Texts of any length are searched whole.
    """

    @F.arrow_udf("struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def of(texts: pa.Array) -> pa.Array:
        sizes, rows, offsets, collapsed = [], [], [0], []
        for block in _blocks(texts):
            for words, runs in zip(block, find_runs(block, min_words, repeats), strict=True):
                sizes.append(len(words))
                rows += runs
                offsets.append(len(rows))
                collapsed.append(b" ".join(collapse(words, runs)))
        table = np.array(rows, np.int64).reshape(-1, 3)
        values = pa.StructArray.from_arrays([pa.array(table[:, k]) for k in range(3)], names=["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), lists, pa.array(collapsed, pa.binary()).cast(pa.string())], names=["n_words", "runs", "collapsed"])

    return of(text)
