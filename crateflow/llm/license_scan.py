"""License notices and license texts inside documents.

The words around each hint at a license are compressed once on their own and
once with each template of a license as a Zstandard dictionary. The templates
that save the largest shares name the likeliest licenses, and only those are
compared word by word, which confirms one of them or none.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from difflib import SequenceMatcher
from functools import cache
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crateflow.llm.licenses import LICENSE_NAMES, LICENSE_TEXTS, NOTICE_FORMS

WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")
#: The thorough search for matches matters for texts of a line.
LEVEL = 19
#: Templates with the largest savings, whose wordings are compared; those of one family save nearly the same.
RANKED = 6
#: Words that a notice may hold besides its wording, as in "under the terms of".
ADDED_WORDS = 3

MATCH = "license string, first_line int, last_line int, saved_bytes int, wording string, missing_words array<string>, added_words array<string>"


def words_of(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


def _hint() -> re.Pattern:
    """What every wording holds: a word about licensing, or the words that lead to a license's name in a notice."""
    leads = {r"[\W_]+".join(map(re.escape, words_of(form.partition("{}")[0])[-2:])) for form in NOTICE_FORMS}
    return re.compile("|".join(["licen[sc]", "copyright", "permission", "redistribut", r"public[\W_]+domain", *sorted(leads)]))


#: A lower-case text without a match states no license.
HINT = _hint()
#: Parts of all matches of ``HINT``; looking for them is faster.
HINT_PARTS = ("under", "licens", "licenc", "copyright", "permission", "redistribut", "public")


class Template(NamedTuple):
    """Wordings that state one license, and a compressor that knows them."""

    license_id: str
    wordings: list[str]
    words: list[list[str]]
    primed: zstandard.ZstdCompressor


def template(license_id: str, wordings: list[str]) -> Template:
    raw = zstandard.ZstdCompressionDict("\n".join(wordings).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    raw.precompute_compress(level=LEVEL)
    return Template(license_id, wordings, [words_of(w) for w in wordings], zstandard.ZstdCompressor(dict_data=raw))


class Match(NamedTuple):
    """A stated license: sorted, the closest comes first. Words count from the start of the text."""

    differ: int
    shortness: int
    license_id: str
    wording: str
    start: int
    end: int
    missing: list[str]
    added: list[str]
    template: Template


class LicenseIndex:
    """Templates of all licenses: short notices, and longer texts."""

    def __init__(self) -> None:
        notices = [template(i, [form.format(name) for name in names for form in NOTICE_FORMS]) for i, names in LICENSE_NAMES.items()]
        texts = [template(i, [text]) for i, wordings in LICENSE_TEXTS.items() for text in wordings]
        #: Each kind with the words that its longest wording has.
        self.kinds = [(max(len(w) for t in kind for w in t.words), kind) for kind in (notices, texts)]
        self.plain = zstandard.ZstdCompressor(level=LEVEL)

    def saved(self, block: bytes, template: Template) -> int:
        """The bytes that a template saves when ``block`` is compressed."""
        return len(self.plain.compress(block)) - len(template.primed.compress(block))

    @staticmethod
    def closest(words: list[str], template: Template, tolerance: float) -> Match | None:
        """The template's wording that differs least from a passage of ``words``.

        None if more than ``tolerance`` of a wording's words are missing, or as
        many added; a few may always be added.
        """
        best = None
        whole = SequenceMatcher(None, "", words, autojunk=False)
        for text, wording in zip(template.wordings, template.words, strict=True):
            whole.set_seq1(wording)
            anchor = whole.find_longest_match()
            if not anchor.size:
                continue
            # The passage lies where the longest common part puts it, give or take the words that may differ.
            may_miss = int(tolerance * len(wording))
            may_add = max(ADDED_WORDS, may_miss)
            low = max(0, anchor.b - anchor.a - may_add)
            near = words[low : anchor.b - anchor.a + len(wording) + may_add]
            same = [m for m in SequenceMatcher(None, wording, near, autojunk=False).get_matching_blocks() if m.size]
            start, end = same[0].b, same[-1].b + same[-1].size
            kept_a = {k for m in same for k in range(m.a, m.a + m.size)}
            kept_b = {k for m in same for k in range(m.b, m.b + m.size)}
            missing = [w for k, w in enumerate(wording) if k not in kept_a]
            added = [near[k] for k in range(start, end) if k not in kept_b]
            if len(missing) <= may_miss and len(added) <= may_add:
                match = Match(len(missing) + len(added), -len(wording), template.license_id, text, low + start, low + end, missing, added, template)
                best = min(best or match, match, key=lambda m: m[:3])
        return best

    def stated(self, text: str, spans: list[tuple[int, int]], words: list[str], first: int, last: int, hint: int, tolerance: float) -> Match | None:
        """The license that the words around number ``hint`` state, if any."""
        ranked = []
        for longest, templates in self.kinds:
            start, end = max(first, hint - longest), min(last, hint + longest + ADDED_WORDS)
            block = text[spans[start][0] : spans[end - 1][1]].encode()
            alone = len(self.plain.compress(block))
            ranked += [(1 - len(t.primed.compress(block)) / alone, start, end, t) for t in templates]
        ranked.sort(key=lambda r: -r[0])
        found = []
        for _, start, end, likely in ranked[:RANKED]:
            if match := self.closest(words[start:end], likely, tolerance):
                found.append(match._replace(start=start + match.start, end=start + match.end))
        return min(found, key=lambda m: m[:3], default=None)

    @staticmethod
    def hinted(text: str) -> bool:
        low = text.lower()
        return any(part in low for part in HINT_PARTS) and HINT.search(low) is not None

    def scan(self, text: str | None, tolerance: float = 0.1) -> list[tuple]:
        """Rows of ``MATCH`` for every license that ``text`` states, in order."""
        if not text or not self.hinted(text):
            return []
        low = text.lower()
        if len(low) != len(text):  # a few capitals grow in lower case; places must stay the same
            low = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
        spans = [m.span() for m in WORD.finditer(low)]
        words, ends = [low[a:b] for a, b in spans], [b for _, b in spans]
        hints = sorted({bisect_left(ends, m.start() + 1) for m in HINT.finditer(low)})
        found, queue = [], [(0, len(words))]
        while queue:
            first, last = queue.pop()
            for hint in hints[bisect_left(hints, first) : bisect_left(hints, last)]:
                if match := self.stated(text, spans, words, first, last, hint, tolerance):
                    passage = slice(spans[match.start][0], spans[match.end - 1][1])
                    lines = text.count("\n", 0, passage.start), text.count("\n", 0, passage.stop)
                    saved = self.saved(text[passage].encode(), match.template)
                    found.append((match.license_id, *lines, saved, match.wording, match.missing, match.added, match.start))
                    # What stands before and after may state further licenses.
                    queue += [(first, match.start), (match.end, last)]
                    break
        return [row[:-1] for row in sorted(found, key=lambda row: row[-1])]


@cache
def license_index() -> LicenseIndex:
    """One index for each Python process."""
    return LicenseIndex()


def licenses_in(text: str | Column, tolerance: float = 0.1) -> Column:
    """Licenses stated in a text column, as an array of ``MATCH``; empty for a null text."""

    @F.pandas_udf(f"array<struct<{', '.join(f.replace(' ', ': ', 1) for f in MATCH.split(', '))}>>")
    def of(texts: pd.Series) -> pd.Series:
        names = [f.split()[0] for f in MATCH.split(", ")]
        index = license_index()
        return pd.Series([[dict(zip(names, row, strict=True)) for row in index.scan(t, tolerance)] for t in texts], dtype=object)

    return of(text)


def scan_licenses(docs: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """A row of ``MATCH`` for each license stated in ``docs(doc_id, text)``, with the document's ID.

    Lines count from 0. At most ``tolerance`` of a wording's words may be missing
    or added, and up to three added in short notices.
    Documents that state no license have no row; repeated rows repeat theirs.
    """
    return docs.select("doc_id", F.explode(licenses_in("text", tolerance)).alias("m")).select("doc_id", "m.*")
