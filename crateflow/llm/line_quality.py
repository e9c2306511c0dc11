"""Quality rules: word and line statistics, and a line labeller that finds boilerplate.

A linear-chain conditional random field labels each line of a text as content
or boilerplate from the line's own features and the label of the line before.
Viterbi decoding picks the best labelling of the whole text, and the share of
characters on content lines decides whether the document stays.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
DIGITS = b"0123456789"
CAPITALS = bytes(range(65, 91))
SMALL = bytes(range(97, 123))
#: Bias; shares of capitals among letters, symbols, exclamation marks and digits; share of repeated
#: words; equal to an earlier line; ends a sentence; length.
N_FEATURES = 9
#: Lines that are trained on as one chain; longer texts are cut into several.
TRAIN_LINES = 64

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_share double, kept boolean"
)


def _held(raw: bytes, chars: bytes) -> int:
    return len(raw) - len(raw.translate(None, chars))


def line_features(raw: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Features and lengths of the lines that hold a word, and how many of them repeat an earlier one."""
    rows, sizes, seen = [], [], set()
    for line in raw.split(b"\n"):
        words = line.split()
        if not words:
            continue
        n = len(line)
        capitals = _held(line, CAPITALS)
        rows.append(
            (
                1.0,
                capitals / (capitals + _held(line, SMALL) + 1),
                min(1.0, 4 * _held(line, SYMBOLS) / n),
                min(1.0, 8 * line.count(b"!") / n),
                _held(line, DIGITS) / n,
                1 - len(set(words)) / len(words),
                float(line in seen),
                float(words[-1][-1:] in b".?!:"),
                min(1.0, n / 200),
            )
        )
        sizes.append(n)
        seen.add(line)
    return np.array(rows, np.float32).reshape(-1, N_FEATURES), np.array(sizes, np.int64), len(rows) - len(seen)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of three words that the text holds more than once."""
    n = len(words)
    if n < 4:
        return 0
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, count()), np.int64, n)
    pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)[1]
    _, inverse, times = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    twice = times[inverse] > 1
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[k : n - 2 + k] |= twice
    return int(covered.sum())


@dataclass
class LineModel:
    """Weights of the random field: per feature and label, and between the labels of neighbouring lines."""

    weights: np.ndarray
    moves: np.ndarray

    def content(self, features: np.ndarray) -> np.ndarray:
        """True for each line that the best labelling calls content."""
        scores = (features @ self.weights).tolist()
        (aa, ab), (ba, bb) = self.moves.tolist()
        a, b = scores[0]
        back = []
        for sa, sb in scores[1:]:
            from_a, from_b = a + aa >= b + ba, a + ab >= b + bb
            back.append((from_a, from_b))
            a, b = (a + aa if from_a else b + ba) + sa, (a + ab if from_b else b + bb) + sb
        label = int(b >= a)
        labels = [label]
        for step in reversed(back):
            label = int(not step[label])
            labels.append(label)
        return np.array(labels[::-1], bool)


def fit_lines(texts: list[tuple[np.ndarray, int]], steps: int = 300, rate: float = 0.05, ridge: float = 1e-3) -> LineModel:
    """Fits the field to ``(features, label)`` of texts whose lines all carry the text's label.

    Gradient ascent (Adam) on the likelihood of the labels; the forward and
    backward sums run over all chains at once.
    """
    chains = [(x[at : at + TRAIN_LINES], y) for x, y in texts for at in range(0, len(x), TRAIN_LINES)]
    n, longest = len(chains), max(len(x) for x, _ in chains)
    data, there = np.zeros((longest, n, N_FEATURES)), np.zeros((longest, n, 1), bool)
    for i, (x, _) in enumerate(chains):
        data[: len(x), i], there[: len(x), i] = x, True
    truth = np.eye(2)[[y for _, y in chains]]
    lines = there.sum()
    theta = np.zeros((N_FEATURES + 2, 2))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    true_moves = np.diag((truth * (there.sum(axis=0) - 1)).sum(axis=0))
    true_sums = np.einsum("tnf,nk->fk", data, truth)
    for step in range(1, steps + 1):
        local, moves = np.exp(data @ theta[:N_FEATURES]), np.exp(theta[N_FEATURES:])
        ahead, behind = local.copy(), np.ones_like(local)
        ahead[0] /= ahead[0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            ahead[t] *= ahead[t - 1] @ moves
            ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            message = (behind[t + 1] * local[t + 1]) @ moves.T
            behind[t] = np.where(there[t + 1], message / message.sum(axis=1, keepdims=True), 1.0)
        share = ahead * behind
        share = np.where(there, share / share.sum(axis=2, keepdims=True), 0.0)
        both = ahead[:-1, :, :, None] * moves * (local[1:] * behind[1:])[:, :, None, :]
        both = np.where(there[1:, :, :, None], both / both.sum(axis=(2, 3), keepdims=True), 0.0)
        slope = np.vstack([true_sums - np.einsum("tnf,tnk->fk", data, share), true_moves - both.sum(axis=(0, 1))]) / lines - ridge * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:N_FEATURES], theta[N_FEATURES:])


def train_line_model(docs: DataFrame, labels: DataFrame, sample_docs: int = 2000) -> LineModel | None:
    """Fits the labeller on at most ``sample_docs`` labelled documents.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 poor). The lines of
    a good document count as content, those of a poor one as boilerplate. The
    sample is the same in every run: the labels with the smallest hash of
    their ID. Null labels are left out. Returns None if a class is missing.
    """
    known = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([line_features((t or "").encode())[0].ravel() for t in texts])

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", features("text").alias("x")).collect()
    texts = [(np.array(r.x, np.float32).reshape(-1, N_FEATURES), int(r.quality)) for r in rows if r.x]
    return fit_lines(texts) if len({y for _, y in texts}) == 2 else None


def judge(text: str | None, model: LineModel | None, min_words: int, max_repeated: int, min_content: float) -> tuple:
    """One row of ``RESULT`` for a text."""
    raw = (text or "").encode()
    words = raw.split()
    n = len(words)
    features, sizes, dup_lines = line_features(raw)
    repeats = repeated_words(words)
    failed = n < min_words or 100 * repeats > max_repeated * n
    share = 0.0
    if n:
        share = 1.0 if model is None else float(sizes[model.content(features)].sum() / sizes.sum())
    word_chars = len(text or "") - _held(raw, SPACE)
    return n, word_chars, _held(raw, SYMBOLS), dup_lines, repeats, failed, share, not failed and share >= min_content


def quality(
    text: str | Column, model: LineModel | None, min_words: int = 50, max_repeated: int = 50, min_content: float = 0.5
) -> Column:
    """Word statistics and verdict for a text column, as a struct of ``RESULT``.

    Words are runs of characters other than ASCII white space; a null text has
    none. A text fails the base rules if it has fewer than ``min_words`` words
    or if more than ``max_repeated`` percent of them lie in repeated windows
    of three words. It is kept if it passes them and at least ``min_content``
    of its characters are on content lines. Without a model all lines count
    as content.
    """

    @F.pandas_udf(RESULT)
    def of(texts: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in RESULT.split(", ")]
        return pd.DataFrame([judge(t, model, min_words, max_repeated, min_content) for t in texts], columns=names)

    return of(text)
