"""Text operators against plain versions of what they compute, and against the tokenizer libraries."""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from crateflow.llm.jobs import piece_model_file
from crateflow.llm.license_scan import LicenseIndex, license_index, scan_licenses
from crateflow.llm.licenses import LICENSE_NAMES, LICENSE_TEXTS, NOTICE_FORMS
from crateflow.llm.line_quality import quality, train_line_model
from crateflow.llm.pieces import decode_ids, encode_text, load_pieces
from crateflow.llm.simhash import drop_near_duplicates, fingerprint_value, near_duplicate_groups
from crateflow.llm.token_counts import PieceCounter, model_pieces, token_counts

SPACE = re.compile(r"[^\x20\x09-\x0D]+")

#: Made up for the tests: odd spacing, scripts, repetition and lengths.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "a  b", " a b ", "one two", "The THE the", "x" * 300, "ab " * 4000, "你好 世界\nпривет 🎈",
    "tab\tand hard space", "▁ below ▁▁", "<s> </s> <0x0A>", "é combining", "1234567890 !!! ??", "\x0b\x0c\r\n mixed",
]


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "clash", 7) for i, t in enumerate(ODD_TEXTS)] + [(3, "\n\n", "clash", 7), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, n_words int")


def plain_fingerprint(text):
    words = SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def plain_components(prints):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    values = sorted(set(prints.values()))
    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if (a ^ b).bit_count() <= 2:
                root[find(b)] = find(a)
    first = {}
    for doc, p in prints.items():
        first[find(p)] = min(first.get(find(p), doc), doc)
    return {doc: first[find(p)] for doc, p in prints.items()}


def test_simhash_groups_match_all_pairs(docs):
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect() if len(r.text) < 6000}
    prints = {doc: plain_fingerprint(t) for doc, t in texts.items()}
    got = near_duplicate_groups(docs.filter(F.length("text") < 6000)).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {d: f"{p:016x}" for d, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == plain_components(prints)


def test_simhash_of_odd_rows(odd_docs):
    for t in ODD_TEXTS:
        assert fingerprint_value(t, 3) % (1 << 64) == plain_fingerprint(t)
    got = near_duplicate_groups(odd_docs).collect()
    assert len(got) == len(ODD_TEXTS) + 2
    wordless = [r for r in got if r.fingerprint == "0" * 16]
    assert {r.doc_id for r in wordless} == {0, 1, 2, 3} and {r.component_id for r in wordless} == {0}
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()).most_common(1)[0][1] == 1
    assert near_duplicate_groups(odd_docs.limit(0)).count() == 0


def plain_statistics(text):
    words = SPACE.findall(text or "")
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if SPACE.search(x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len({*lines}), len(covered), failed


def test_quality_statistics(docs, odd_docs):
    for table in (docs, odd_docs):
        for r in table.select("text", quality("text", None).alias("q")).collect():
            assert tuple(r.q)[:6] == plain_statistics(r.text)
            assert r.q.kept == (not r.q.base_failed)


def test_line_labels_agree_with_labels_held_out(spark, docs, data_dir):
    labels = spark.read.parquet(str(data_dir / "sf0.01" / "labels.parquet"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0
    model = train_line_model(docs, labels.filter(~held_out))
    judged = docs.join(labels.filter(held_out), "doc_id").select("quality", quality("text", model).alias("q")).filter("not q.base_failed").collect()
    assert sum(r.q.kept for r in judged if r.quality == 1) >= 0.99 * sum(r.quality == 1 for r in judged)
    assert sum(not r.q.kept for r in judged if r.quality == 0) >= 0.9 * sum(r.quality == 0 for r in judged)


def test_line_model_needs_both_labels(spark, docs):
    one_kind = spark.createDataFrame([(1, 1), (2, 1), (None, 0), (3, None)], "doc_id long, quality int")
    assert train_line_model(docs, one_kind) is None
    assert train_line_model(docs, one_kind.limit(0)) is None


def test_pieces_match_the_library(spark, docs, odd_docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=piece_model_file())
    model = load_pieces(piece_model_file())
    for table in (docs, odd_docs):
        encoded = table.select("text", encode_text("text", model).alias("ids"))
        for r in encoded.select("text", "ids", decode_ids("ids", model).alias("back")).collect():
            if r.text is None:
                assert r.ids is None and r.back is None
                continue
            assert r.ids == library.encode(r.text), r.text[:80]
            assert r.back == r.text.replace("▁", " ")


def test_word_pieces_match_the_library(docs, odd_docs):
    from tokenizers.models import WordPiece

    pieces = model_pieces(piece_model_file())
    names = [p if p.startswith("▁") else f"##{p}" for p in pieces] + ["[UNK]"]
    library = WordPiece({n: i for i, n in enumerate(names)}, unk_token="[UNK]", max_input_chars_per_word=100_000)
    counter = PieceCounter(pieces)
    known = {}
    for table in (docs.limit(300), odd_docs):
        for r in table.select("text", token_counts("text", counter).alias("t")).collect():
            words = SPACE.findall(r.text or "")
            for w in {*words} - {*known}:
                known[w] = [t.value for t in library.tokenize(f"▁{w}")]
            assert r.t.n_words == len(words)
            assert r.t.n_tokens == sum(len(known[w]) for w in words)
            assert r.t.n_unknown == sum(known[w] == ["[UNK]"] for w in words)


def test_licenses_in_documents(docs):
    notice = re.compile(r"^(?:Released|Licensed|This work is licensed) under (.*)\.$")
    want = Counter()
    for r in docs.collect():
        want.update((r.doc_id, n, m[1]) for n, line in enumerate(r.text.split("\n")) if (m := notice.match(line)))
    names = {"the MIT License": "MIT", "CC BY-NC 4.0": "CC-BY-NC-4.0", "the Apache License, Version 2.0": "Apache-2.0",
             "the GNU General Public License, version 3": "GPL-3.0"}
    got = Counter((r.doc_id, r.first_line, r.license) for r in scan_licenses(docs).collect())
    assert want and got == Counter({(d, n, names[name]): c for (d, n, name), c in want.items()})


def test_license_texts():
    index = license_index()
    for license_id, texts in LICENSE_TEXTS.items():
        found = index.scan(f"Some code.\n\n{texts[0]}\n\nint main;")
        assert [f[0] for f in found] == [license_id], (license_id, found)
    changed = LICENSE_TEXTS["MIT"][0].replace("free of charge", "without charge")
    assert index.scan(changed)[0][0] == "MIT" and index.scan(changed)[0][5:] == (["free", "of"], ["without"])
    assert not index.scan("You need a license to drive, and permission to park here.")
    two = "Released under the MIT License.\nLicensed under CC BY 4.0."
    assert [f[0] for f in index.scan(two)] == ["MIT", "CC-BY-4.0"]
    assert index.scan(None) == index.scan("") == []


#: How texts also put it, and the license they mean.
LOOSE_NOTICES = {
    "Licensed under the terms of the MIT license": "MIT",
    "License: MIT": "MIT",
    "Licensed under Apache 2.0.": "Apache-2.0",
    "Licensed under the GPLv3.": "GPL-3.0",
    "Licensed under the Mozilla Public License 2.0.": "MPL-2.0",
    "Released under the Unlicense": "Unlicense",
}
PROSE = "Children ran across green meadows while thunder rolled beyond distant hills. " * 8


def every_notice():
    for license_id, names in LICENSE_NAMES.items():
        for form in NOTICE_FORMS:
            yield from ((form.format(name), license_id) for name in names)
    yield from LOOSE_NOTICES.items()


def test_every_notice_is_found_inside_a_line():
    index = license_index()
    wrong = [(t, i, index.scan(t)) for n, i in every_notice() for t in (n, f"{PROSE}{n} {PROSE}") if [f[0] for f in index.scan(t)] != [i]]
    assert not wrong, (len(wrong), wrong[:5])
    two = f"{PROSE}\n{PROSE}Licensed under the MIT License. {PROSE}Available under CC BY 4.0. {PROSE}"
    assert [f[:3] for f in index.scan(two)] == [("MIT", 1, 1), ("CC-BY-4.0", 1, 1)]


def test_savings_decide_which_license_is_found():
    index = LicenseIndex()
    # Templates that know nothing save the same on every text.
    index.kinds = [(n, [t._replace(primed=index.plain) for t in kind]) for n, kind in index.kinds]
    found = [[f[0] for f in index.scan(n)] == [i] for n, i in every_notice()]
    assert sum(found) < len(found) / 2


def test_licenses_of_odd_rows(spark):
    rows = [(1, "Licensed under the MIT License."), (1, "Licensed under the MIT License."), (None, "License: ISC"), (3, None), (4, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"license": F.lit("clash"), "m": F.lit(1)})
    assert sorted((r.doc_id or 0, r.license) for r in scan_licenses(table).collect()) == [(0, "ISC"), (1, "MIT"), (1, "MIT")]
    assert scan_licenses(table.limit(0)).count() == 0


def test_tokenizer_folder_is_named():
    assert os.path.exists(piece_model_file())


def test_pieces_of_text_without_spaces():
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(4)
    # Made up: 40,000 characters in a row, common and rare ones, with some Latin between them.
    text = "".join(chr(rng.randrange(0x4E00, 0x5200)) if rng.random() < 0.9 else rng.choice(["。", "の", "abc", "12", "한국"]) for _ in range(40_000))
    model, library = load_pieces(piece_model_file()), SentencePieceProcessor(model_file=piece_model_file())
    start = time.process_time()
    (ids,) = model.encode([text])
    assert time.process_time() - start < 2
    assert np.frombuffer(ids, "<i4").tolist() == library.encode(text)
