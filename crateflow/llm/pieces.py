"""SentencePiece encoding and decoding, many words at a time.

Words of equal length advance together through a Viterbi search: at each
position the hashes of all substrings that end there are looked up among the
sorted hashes of the pieces, and the best predecessor is kept as a back
pointer. For a byte-pair vocabulary a step from one piece to the next scores
nothing if byte-pair merging would leave the two side by side, and is ruled
out otherwise. Exactly one path per word survives: the one merging yields.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
#: Superscripts and fractions count as signs: pieces join them with a full stop, and letters never.
LETTER = r"[^\W\d_¹²³¼½¾]"
BASE = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.int64(1) << 60
#: Leaves 20 bits of a hash, by which most substrings that are no piece are told at once.
FILTER_SHIFT = np.uint64(44)
#: Slots for remembered answers on neighbouring pieces; a power of two.
PAIR_SLOTS = 1 << 20
#: Words whose pieces a task remembers before it forgets those not in use.
REMEMBERED_WORDS = 200_000
#: Characters of a unit beyond which it is worth looking for further cuts.
LONG_UNIT = 24
#: Bytes of text that are encoded together, which bounds a task's memory.
BLOCK_BYTES = 2_000_000


def unit_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Splits a text where no piece can reach across.

    That is before the spaces in front of a word, at line ends, and between a
    letter and a sign that follows a letter in none of the ``pieces``.
    """
    joined = {m[1] for p in pieces for m in re.finditer(f"(?<={LETTER})([^\\w{SPACE}])", p)}
    free = "".join(re.escape(c) for c in map(chr, range(33, 127)) if not c.isalnum() and c != "_" and c not in joined)
    if not free:
        return re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
    return re.compile(f"{SPACE}*[^{SPACE}\n](?:[^\\W_]++|[^{SPACE}\n{free}]|(?<!{LETTER})[{free}])*+|{SPACE}+|\n")


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    out = np.zeros((codes.shape[1] + 1, len(codes)), np.uint64)
    for k, column in enumerate(codes.T.astype(np.uint64)):
        out[k + 1] = out[k] * BASE + (column + np.uint64(1))
    return out


def _pairs(text: str) -> np.ndarray:
    """A number for each two characters that stand side by side."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    return codes[:-1] << 32 | codes[1:]


class PieceModel:
    """The pieces of a byte-pair SentencePiece model, laid out for lookups in arrays."""

    def __init__(self, pieces: list[str], scores: list[float], ordinary: list[bool], byte_ids: list[int], unknown_id: int) -> None:
        self.bytes_of = [p.replace(SPACE, " ").encode() if ok else b"" for p, ok in zip(pieces, ordinary, strict=True)]
        for value, piece in enumerate(byte_ids):
            self.bytes_of[piece] = bytes([value])
        self.byte_ids, self.unknown_id = byte_ids, unknown_id
        rank = {p: int(-s) for p, s, ok in zip(pieces, scores, ordinary, strict=True) if ok and len(p) > 1}
        ids = {p: i for i, (p, ok) in enumerate(zip(pieces, ordinary, strict=True)) if ok}
        n = len(pieces)
        self.unspelt = n  # stands for a character that no piece holds
        self.rank, self.left, self.right = np.full(n + 1, -1), np.full(n + 1, -1), np.full(n + 1, -1)
        pairs, reached = {}, []
        for p, i in ids.items():
            if len(p) > 1:
                halves = self._halves(p, rank)
                if halves is None:
                    continue
                self.rank[i], self.left[i], self.right[i] = rank[p], ids[halves[0]], ids[halves[1]]
                for k in range(1, len(p)):
                    if p[:k] in ids and p[k:] in ids:
                        pairs[ids[p[:k]] * (n + 1) + ids[p[k:]]] = rank[p]
            reached.append((p, i))
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        by_length: dict[int, list[tuple[str, int]]] = {}
        for p, i in reached:
            by_length.setdefault(len(p), []).append((p, i))
        self.tables = {}
        self.likely = np.zeros(1 << 20, bool)
        for length, found in by_length.items():
            keys = _prefix_hashes(_codes([p for p, _ in found]))[-1]
            order = np.argsort(keys)
            self.tables[length] = keys[order], np.array([i for _, i in found], np.int64)[order]
            self.likely[(keys >> FILTER_SHIFT).astype(np.int64)] = True
        self.unit = unit_pattern(p for p, _ in reached)
        self.touching = np.unique(np.concatenate([_pairs(p) for p, _ in reached]))
        self.known: dict[str, bytes] = {}
        self.slots: np.ndarray | None = None

    @staticmethod
    def _halves(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
        """The last two parts that merging joins into ``piece``; None if it never gets there."""
        parts = [*piece]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda k: rank.get(parts[k] + parts[k + 1], NEVER))
            if parts[best] + parts[best + 1] not in rank:
                return None
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts[0], parts[1]

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "slots": None}

    def _settled(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """True where merging leaves pieces ``a`` and ``b`` side by side.

        Undoes merges from the latest on. At each point the two parts that
        touch must not be a pair that would have merged before either part
        was used up; of equal ranks the left one merges first.
        """
        ok, at = np.ones(len(a), bool), np.arange(len(a))
        until_a, until_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(at):
            key = a * (self.unspelt + 1) + b
            where = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            joined = np.where(self.pair_keys[where] == key, self.pair_ranks[where], NEVER)
            crossed = (joined < until_a) & (joined <= until_b) & (joined < NEVER)
            ok[at[crossed]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            undo_a = rank_a > rank_b
            until_a, until_b = np.where(undo_a, rank_a, until_a), np.where(undo_a, until_b, rank_b)
            on = ~crossed & (np.maximum(rank_a, rank_b) >= 0)
            a, b = np.where(undo_a, self.right[a], a)[on], np.where(undo_a, b, self.left[b])[on]
            at, until_a, until_b = at[on], until_a[on], until_b[on]
        return ok

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """As ``_settled``, with earlier answers remembered by pair."""
        if self.slots is None:
            self.slots = np.full(PAIR_SLOTS, -1, np.int64)
        key = a * (self.unspelt + 1) + b
        slot = (key.astype(np.uint64) * BASE >> np.uint64(44)).astype(np.int64)
        held = self.slots[slot]
        new = held >> 1 != key
        if new.any():
            held[new] = key[new] * 2 + self._settled(a[new], b[new])
            self.slots[slot[new]] = held[new]
        return (held & 1).astype(bool)

    def search(self, words: list[str]) -> list[bytes]:
        """Piece IDs of words of one length, as 32-bit numbers."""
        codes = _codes(words)
        n, length = codes.shape
        hashes = _prefix_hashes(codes)
        powers = [np.uint64(pow(int(BASE), k, 1 << 64)) for k in range(length + 1)]
        last, back = np.full((length + 1, n), -1, np.int64), np.zeros((length + 1, n), np.int64)
        for end in range(1, length + 1):
            for size, (keys, ids) in self.tables.items():
                start = end - size
                if start < 0:
                    continue
                probe = hashes[end] - hashes[start] * powers[size]
                hit = np.flatnonzero(self.likely[(probe >> FILTER_SHIFT).astype(np.int64)])
                if start:
                    hit = hit[last[start, hit] >= 0]
                if not len(hit):
                    continue
                probe = probe[hit]
                where = np.minimum(np.searchsorted(keys, probe), len(keys) - 1)
                found = keys[where] == probe
                hit, piece = hit[found], ids[where[found]]
                if start:
                    follows = self.may_follow(last[start, hit], piece)
                    hit, piece = hit[follows], piece[follows]
                better = size > back[end, hit]
                last[end, hit[better]], back[end, hit[better]] = piece[better], size
            # A character without a piece of its own merges with nothing.
            lone = np.flatnonzero(last[end] < 0)
            if len(lone):
                single_keys, _ = self.tables[1]
                probe = (hashes[end] - hashes[end - 1] * powers[1])[lone]
                lone = lone[single_keys[np.minimum(np.searchsorted(single_keys, probe), len(single_keys) - 1)] != probe]
                last[end, lone], back[end, lone] = self.unspelt, 1
        at, rows, steps = np.full(n, length), np.arange(n), []
        while len(rows):
            steps.append((rows, last[at, rows], at))
            at = at - back[at, rows]
            rows, at = rows[at > 0], at[at > 0]
        row, piece, end = (np.concatenate(x) for x in zip(*steps, strict=True))
        order = np.lexsort((end, row))
        row, piece, end = row[order], piece[order], end[order]
        flat, stops = piece.astype("<i4").tobytes(), (4 * np.cumsum(np.bincount(row, minlength=n))).tolist()
        found = [flat[a:b] for a, b in zip([0, *stops], stops, strict=False)]
        for k in np.unique(row[piece == self.unspelt]).tolist():
            here = row == k
            found[k] = np.array(self._spelt(words[k], piece[here].tolist(), end[here].tolist()), "<i4").tobytes()
        return found

    def _spelt(self, word: str, pieces: list[int], ends: list[int]) -> list[int]:
        """``pieces`` with characters that have no piece written as bytes, or as unknown."""
        out = []
        for piece, end in zip(pieces, ends, strict=True):
            if piece != self.unspelt:
                out.append(piece)
            else:
                out.extend([self.byte_ids[b] for b in word[end - 1].encode()] if self.byte_ids else [self.unknown_id])
        return out

    def units(self, text: str) -> list[str]:
        """``text`` in parts that no piece reaches across.

        Long ones, as in scripts without spaces, are also cut between characters
        that stand side by side in no piece.
        """
        found = self.unit.findall(SPACE + text.replace(" ", SPACE))
        if max(map(len, found)) <= LONG_UNIT:
            return found
        parts = []
        for unit in found:
            if len(unit) <= LONG_UNIT:
                parts.append(unit)
            else:
                cuts = (np.flatnonzero(~np.isin(_pairs(unit), self.touching)) + 1).tolist()
                parts += map(unit.__getitem__, map(slice, [0, *cuts], [*cuts, len(unit)]))
        return parts

    def encode(self, texts: list[str | None]) -> list[bytes | None]:
        """Piece IDs of each text as 32-bit numbers: none for an empty text, None for None."""
        split = [self.units(t) if t else [] for t in texts]
        present = {*chain.from_iterable(split)}
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {w: self.known[w] for w in present.intersection(self.known)}
        by_length: dict[int, list[str]] = {}
        for word in present.difference(self.known):
            by_length.setdefault(len(word), []).append(word)
        for words in by_length.values():
            self.known.update(zip(words, self.search(words), strict=True))
        return [None if t is None else b"".join(map(self.known.__getitem__, s)) for t, s in zip(texts, split, strict=True)]

    def decode(self, ids: list[int]) -> str:
        """The text of piece IDs; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace")[1:]


def load_pieces(model_file: str) -> PieceModel:
    """Reads a byte-pair SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    m = SentencePieceProcessor(model_file=model_file)
    ids = range(m.vocab_size())
    ordinary = [not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i)) for i in ids]
    byte_ids = sorted((i for i in ids if m.is_byte(i)), key=m.id_to_piece)
    return PieceModel([m.id_to_piece(i) for i in ids], [m.get_score(i) for i in ids], ordinary, byte_ids, m.unk_id())


def encode_text(text: str | Column, model: PieceModel) -> Column:
    """Piece IDs of a text column, as ``array<int>``; null for a null text."""

    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        block = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
        coded = [x for a, b in pairwise(cuts) for x in model.encode(texts[a:b].to_pylist())]
        stops = np.cumsum([0, *(len(x) // 4 if x else 0 for x in coded)])
        values = pa.array(np.frombuffer(b"".join(x for x in coded if x), "<i4"))
        return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), values, mask=pa.array([x is None for x in coded], pa.bool_()))

    # Otherwise Spark encodes anew for each column that is made from the result.
    return of.asNondeterministic()(text)


def decode_ids(ids: str | Column, model: PieceModel) -> Column:
    """The text of a column of piece IDs; null for null."""

    @F.arrow_udf("string")
    def of(rows: pa.Array) -> pa.Array:
        values, stops = rows.values.to_numpy(), rows.offsets.tolist()
        known = rows.is_valid().to_pylist()
        return pa.array([model.decode(values[a:b].tolist()) if ok else None for ok, a, b in zip(known, stops, stops[1:], strict=False)], pa.string())

    return of(ids)
