"""Token sequences of one length, filled with documents that are alike.

Each document's tokens are counted in hashed buckets and projected to a few
dimensions, so documents with similar words lie close together. A Hilbert curve
visits that space without jumps. Sorted by their place on the curve, documents
go into sequences one after the other, each neighbour of the last.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from crateflow.session import stored

#: Hashed token buckets, and the dimensions they are projected to.
BUCKETS = 256
DIMENSIONS = 3
#: Steps of the curve's grid along each dimension, as a power of two.
GRID_BITS = 16
#: Pieces of words whose tokens a Python worker remembers, and bytes of text that it encodes together.
REMEMBERED = 1 << 20
BLOCK_BYTES = 1 << 23
#: How the tokenizer cuts normalised text into the pieces that it encodes; here, spaces between words are found too.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+| ")
TOKEN = np.dtype("<u4")


def joined(rows: pa.Array, order: pa.Array | np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary ``rows`` taken in ``order``, and joined up to each of ``ends``."""
    bounds = pa.array(np.concatenate([[0], ends]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(bounds, rows.take(pa.array(order))), pa.scalar(b"", rows.type))


class WordEncoder:
    """Tokens of texts by a tokenizer that never joins words, as little-endian 32-bit numbers.

    Texts hold most words often, so each different word of a block is cut into
    pieces once. Words with other capitals or punctuation share pieces, whose
    tokens are remembered. New pieces go through the library together. It marks
    the token that ends a piece, which tells them apart again.
    """

    def __init__(self, file: str) -> None:
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.encode_special_tokens = True
        # The library gets pieces, which are normalised and cut already.
        self.tokenizer.normalizer = normalizers.Sequence([])
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        # A space has no tokens and is number 0, so it marks where a word ends.
        self.numbers, self.tokens = {" ": 0}, pa.array([b""], pa.binary())

    def _learn(self, pieces: set[str]) -> None:
        """Encodes ``pieces`` that are not known yet."""
        new = [*(pieces - self.numbers.keys())]
        if len(self.numbers) + len(new) > REMEMBERED:
            self._forget()
            new = [*(pieces - self.numbers.keys())]
        if not new:
            return
        (encoding,) = self.tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)
        ids = np.array(encoding.ids, TOKEN)
        cuts = np.flatnonzero(self.ends[ids]) + 1
        if len(cuts) != len(new):
            raise ValueError("the vocabulary doesn't mark the ends of words")
        single = pa.array(ids).view(pa.binary(TOKEN.itemsize)).cast(pa.binary())
        self.tokens = pa.concat_arrays([self.tokens, joined(single, np.arange(len(ids)), cuts)])
        self.numbers.update(zip(new, range(len(self.numbers), len(self.tokens)), strict=True))

    def _encode_words(self, words: np.ndarray) -> pa.Array:
        # Each letter is lowered by itself; Python would lower a sigma by its place in the word.
        plain = unicodedata.normalize("NFC", " ".join([*words, ""])).replace("\u03a3", "\u03c3").lower()
        found = PIECE.findall(plain)
        self._learn({*found})
        order = np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found))
        return joined(self.tokens, order, np.flatnonzero(order == 0) + 1)

    def encode(self, texts: list[str | None] | pa.Array) -> Iterator[bytes]:
        """The tokens of each text; a null text has none. A few texts at a time are taken apart, which bounds the memory."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        blocks = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]
        for start, end in pairwise(cuts):
            split = pc.ascii_split_whitespace(texts.slice(start, end - start))
            words = split.flatten().dictionary_encode()
            tokens = self._encode_words(words.dictionary.to_numpy(zero_copy_only=False))
            ends = np.cumsum(split.value_lengths().to_numpy(zero_copy_only=False))
            yield from joined(tokens, words.indices, ends).to_pylist()


@lru_cache(maxsize=1)
def word_encoder(file: str) -> WordEncoder:
    return WordEncoder(file)


def document_tokens(text: str | Column, tokenizer_file: str, end_token: int | None = None) -> Column:
    """Tokens of a text as little-endian 32-bit numbers, and ``place``, where its words put it in space.

    ``end_token`` follows each text, also a null or empty one.
    """
    rng = np.random.default_rng(0)
    bucket = rng.integers(BUCKETS, size=1 << 17)
    directions = rng.normal(size=(BUCKETS, DIMENSIONS))
    last = b"" if end_token is None else np.array([end_token], TOKEN).tobytes()

    @F.arrow_udf("struct<tokens: binary, place: array<double>>")
    def of(texts: pa.Array) -> pa.Array:
        tokens = [t + last for t in word_encoder(tokenizer_file).encode(texts)]
        places = np.zeros((len(tokens), DIMENSIONS))
        for n, raw in enumerate(tokens):
            counts = np.bincount(bucket[np.frombuffer(raw, TOKEN) % len(bucket)], minlength=BUCKETS)
            places[n] = np.sqrt(counts / max(1, counts.sum())) @ directions
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(tokens) + 1) * DIMENSIONS, pa.int32()), pa.array(places.ravel()))
        return pa.StructArray.from_arrays([pa.array(tokens, pa.binary()), lists], names=["tokens", "place"])

    return of(text)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of grid cells, a row of coordinates below ``2 ** bits`` each.

    From the top bit down, each half of the grid is turned and mirrored so that
    its curve starts where the last one ended; then the bits interleave.
    """
    x = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for k in range(len(x)):
            upper = x[k] >> bit & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[k] ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> bit & 1
    return key


def curve_key(place: str, means: list[float], deviations: list[float]) -> Column:
    """The place on the curve of points that spread by ``deviations`` around ``means``."""
    mean, scale = np.array(means), np.maximum(np.array(deviations), 1e-12)

    @F.arrow_udf("long")
    def of(places: pa.Array) -> pa.Array:
        points = places.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(mean))
        # A logistic curve spreads the points almost evenly over the grid.
        shares = 1 / (1 + np.exp(-1.7 * np.clip((points - mean) / scale, -8, 8)))
        return pa.array(hilbert_keys((shares * ((1 << GRID_BITS) - 1)).astype(np.int64), GRID_BITS))

    return of(place)


#: ``tokens`` are those of a document from number ``start`` on; they stand in the sequence at ``offset``.
PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


class Sequences:
    """Deals documents into sequences; keeps the pieces of the one that is still open."""

    def __init__(self, size: int, first_id: int) -> None:
        self.size, self.id, self.filled = size, first_id, 0
        self.open: list[tuple] = []
        self.full: list[tuple] = []

    def add(self, doc_id: int | None, tokens: bytes, start: int, total: int) -> None:
        """Puts ``tokens``, those from ``start`` on out of ``total``, behind what is there."""
        at = 0
        while at < len(tokens):
            part = tokens[at : at + 4 * (self.size - self.filled)]
            self.open.append((doc_id, start + at // 4, len(part) // 4, part, total, self.id, self.filled))
            self.filled += len(part) // 4
            at += len(part)
            if self.filled == self.size:
                self.close()

    def close(self) -> None:
        self.full += self.open
        self.open, self.filled, self.id = [], 0, self.id + 1

    def finish(self) -> None:
        """Deals what is left into sequences whose lengths are powers of two, the longest first."""
        pieces, left, size = self.open, self.filled, self.size
        self.open, self.filled = [], 0
        for doc_id, start, _, tokens, total, _, _ in pieces:
            while tokens:
                self.size = self.size if self.filled else 1 << left.bit_length() - 1
                part = tokens[: 4 * (self.size - self.filled)]
                left -= len(part) // 4
                self.add(doc_id, part, start, total)
                tokens, start = tokens[len(part) :], start + len(part) // 4
        self.size = size


def _deal(size: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = None
        for batch in batches:
            for doc_id, tokens, part in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tokens", "part")), strict=True):
                sequences = sequences or Sequences(size, part << 40)
                sequences.add(doc_id, tokens, 0, len(tokens) // 4)
            if sequences and sequences.full:
                yield _rows(sequences)
        if sequences:
            sequences.finish()
            yield _rows(sequences)

    return of


def _rows(sequences: Sequences) -> pa.RecordBatch:
    rows, sequences.full = sequences.full, []
    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    columns = [*zip(*rows, strict=True)] or [()] * len(kinds)
    names = [c.split()[0] for c in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 4096, end_token: int | None = None) -> DataFrame:
    """All tokens of ``docs`` in sequences of ``size``, similar documents side by side.

    ``size`` is a power of two. Returns a row for each piece of a document:
    ``doc_id``, its ``start`` and ``length`` in the document, ``tokens`` as
    little-endian 32-bit numbers, the document's ``doc_tokens``, and its
    ``sequence_id`` and ``offset`` there. Every sequence is full, except that
    each sorted part of the table ends with some whose lengths are smaller
    powers of two, so a model that takes such lengths needs no padding.

    A null text is empty; it has a row only if ``end_token`` is given. Repeated
    rows are packed as often as they come, and null IDs stay null.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), document_tokens("text", tokenizer_file, end_token).alias("d"))
    rows = stored(rows.select("doc_id", "d.*"), "tokens")
    axes = range(DIMENSIONS)
    spread = rows.agg(*(f(F.get("place", k)).alias(f"{f.__name__}{k}") for f in (F.avg, F.stddev_pop) for k in axes)).first()
    means, deviations = ([x or 0.0 for x in spread[k * DIMENSIONS : (k + 1) * DIMENSIONS]] for k in (0, 1))
    # Copies share a key; by ID, even many of them spread over several parts.
    order = ["key", "doc_id", "print"]
    keyed = rows.select("doc_id", "tokens", curve_key("place", means, deviations).alias("key"), F.xxhash64("tokens").alias("print"))
    sorted_rows = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_rows.select("doc_id", "tokens", F.spark_partition_id().alias("part")).mapInArrow(_deal(size), PIECES)
