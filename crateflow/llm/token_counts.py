"""Word-piece token counts in one pass over each word.

Greedy longest-match tokenization restarts after each piece. Here a trie over
the vocabulary gets failure links instead: where no child fits, the link leads
to the state that restarting would reach, and a number beside it says how many
pieces that settles. A word is counted in time linear in its length, and no
piece is ever built (Song et al., "Fast WordPiece Tokenization", 2021).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Collection

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_START = "▁"
#: Words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


class PieceCounter:
    """Counts the pieces of words under a vocabulary.

    ``pieces`` that begin with ``WORD_START`` fit at the start of a word, all
    others inside it. ``WORD_START`` alone is a piece for words whose first
    letters have no piece of their own.
    """

    def __init__(self, pieces: Collection[str]) -> None:
        # States 0 and 1 are the roots: the start of a word and a place inside it.
        self.steps: dict[tuple[int, str], int] = {}
        ends = set()
        children: dict[int, list[tuple[str, int]]] = {0: [], 1: []}
        for piece in pieces:
            at, chars = (0, piece[1:]) if piece[:1] == WORD_START else (1, piece)
            if not chars:
                continue
            for c in chars:
                nxt = self.steps.get((at, c))
                if nxt is None:
                    nxt = self.steps[at, c] = len(children)
                    children[at].append((c, nxt))
                    children[nxt] = []
                at = nxt
            ends.add(at)
        self.link = [-1] * len(children)
        self.popped = [0] * len(children)
        if WORD_START in pieces:
            self.link[0], self.popped[0] = 1, 1
        queue = deque([0, 1])
        while queue:
            parent = queue.popleft()
            for c, child in children[parent]:
                queue.append(child)
                if child in ends:
                    self.link[child], self.popped[child] = 1, 1
                    continue
                at, done = self.link[parent], self.popped[parent]
                while at >= 0 and (at, c) not in self.steps:
                    done += self.popped[at]
                    at = self.link[at]
                if at >= 0:
                    self.link[child], self.popped[child] = self.steps[at, c], done

    def count(self, word: str) -> int:
        """Pieces of ``word``; -1 if the vocabulary cannot spell it."""
        steps, link, popped = self.steps, self.link, self.popped
        at = pieces = 0
        for c in word:
            nxt = steps.get((at, c))
            while nxt is None:
                pieces += popped[at]
                at = link[at]
                if at < 0:
                    return -1
                nxt = steps.get((at, c))
            at = nxt
        while at > 1:
            pieces += popped[at]
            at = link[at]
        return pieces if at >= 0 else -1


def model_pieces(model_file: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [model.id_to_piece(i) for i in range(model.vocab_size()) if not any(test(i) for test in special)]


def token_counts(text: str | Column, counter: PieceCounter) -> Column:
    """``n_words``, ``n_tokens`` and ``n_unknown`` of a text column, as a struct.

    Words end at ASCII white space. A word that the vocabulary cannot spell is
    one unknown token. A null or empty text has none of either.
    """

    @F.pandas_udf("n_words long, n_tokens long, n_unknown long")
    def of(texts: pd.Series) -> pd.DataFrame:
        known: dict[bytes, int] = {}
        rows = []
        for t in texts:
            words = t.encode().split() if t else []
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            for w in {*words}.difference(known):
                known[w] = counter.count(w.decode())
            counts = [*map(known.__getitem__, words)]
            unknown = counts.count(-1)
            rows.append((len(words), sum(counts) + 2 * unknown, unknown))
        return pd.DataFrame(rows, columns=["n_words", "n_tokens", "n_unknown"])

    return of(text)
