"""Spelling variants, largest products and resampling towards a target, against brute force on small tables."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from clicklake.llm import resampling, spelling, top_products
from clicklake.llm.numbered import numbered

# Made-up texts for these tests.
TEXTS = [
    "The quick brown fox jumps over the lazy dog " * 3,
    "Ça va? ÉTÉ à la plage, ÷ and 42 times 7 " * 4,
    "", None, "   ", "one", "one two", "a-b_c`d{e|f}g~h",
    "The quick brown fox jumps over the lazy dog " * 3,
    "token\x00with\x7fodd bytes\x85and\xa0blanks 日本語 " * 6,
]


def _runs(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    return words, [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def _bucket(run):
    return crc32(run.encode()) % 10_000


@pytest.mark.parametrize("piece", [1, 5, 17, 1 << 20])
def test_run_buckets_do_not_depend_on_the_piece_size(monkeypatch, piece):
    monkeypatch.setattr(resampling, "_BYTES_AT_ONCE", piece)
    for text in TEXTS:
        words, runs = _runs(text)
        parts = list(resampling.bucket_runs(text))
        assert sum(n for n, _ in parts) == len(words)
        assert Counter(b for _, part in parts for b in part.tolist()) == Counter(map(_bucket, runs))


def test_resampling_equals_brute_force(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(200)] + [(1000, "word " * 300_000, "x"), (None, TEXTS[0], "x")]
    target = [("the lazy dog", 1), (None, 2), ("42 times 7", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = resampling.resampled(docs, spark.createDataFrame(target, "text string, rank int"), percent=20).collect()

    runs = [[_bucket(r) for r in _runs(text)[1]] for _, text, _ in rows]
    ours, theirs = Counter(b for r in runs for b in r), Counter(_bucket(r) for text, _ in target for r in _runs(text)[1])
    s, t = ours.total() + 10_000, theirs.total() + 10_000
    want, fit = {}, []
    for (doc, text, _), buckets in zip(rows, runs):
        weight = sum(math.floor(1000 * math.log((theirs[b] + 1) * s / ((ours[b] + 1) * t))) for b in buckets)
        share = (int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(share)))
        want[doc] = (len(buckets), weight, score, None)
        if len(_runs(text)[0]) >= 20:
            fit.append((-score, math.inf if doc is None else doc, doc))
    for place, (_, _, doc) in enumerate(sorted(fit)[: len(fit) * 20 // 100]):
        want[doc] = (*want[doc][:3], place + 1)
    assert {r[0]: tuple(r[1:]) for r in found} == want


def test_resampling_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert resampling.resampled(docs.limit(0), docs).count() == 0
    assert [r["rank"] for r in resampling.resampled(docs, docs.limit(0)).collect()] == [None, None]


def test_row_numbers_follow_the_order(spark):
    table = spark.range(1000).selectExpr("id", "id % 7 AS kind").repartition(13)
    found = numbered(table, "kind", "id").orderBy("row").collect()
    assert [r["row"] for r in found] == list(range(1000))
    assert [(r["kind"], r["id"]) for r in found] == sorted((i % 7, i) for i in range(1000))


def _best(rows, every, top):
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for at, (query, own) in enumerate(usable):
        if query % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for j, (i, v) in enumerate(usable) if j != at and len(v) == len(own))
            want += [(query, place + 1, i, -score) for place, (score, i) in enumerate(scores[:top])]
    return sorted(want)


@pytest.mark.parametrize("cells", [64, 400, 1 << 22])
def test_products_equal_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(top_products, "_BUCKET_CELLS", cells)
    monkeypatch.setattr(top_products, "_BLOCK_CELLS", 2 * cells)
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8))
    near = [centres[i % 6] * random.uniform(0.1, 4) + random.normal(size=8) * 0.02 for i in range(240)]
    rows = list(enumerate([*(v.tolist() for v in near), *[[0.25] * 8] * 30, *[[0.0] * 8] * 5, [1.0, 2.0], [3.0, -1.0], []]))
    rows += [(500, None), (505, [1.0, None] * 4), (510, [math.inf] * 8), (515, [math.nan] * 8), (None, [1.0] * 8), (520, [1e9] * 8)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int")
    found = top_products.top_products(table, table["vec_id"] % 5 == 0, top=4)
    assert sorted(map(tuple, found.collect())) == _best(rows, 5, 4)
    assert top_products.top_products(table.limit(0), table["vec_id"] == 0).count() == 0


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(counts):
    forms, near = {}, {w: [v for v in counts if v != w and _one_edit(v, w)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[word]:
            forms[word] = best
    want = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        want.add((word, form, root, n, len(near[word]), counts.get(form)))
    return want


@pytest.mark.parametrize("block", [3, 2048])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "_BLOCK_WORDS", block)
    random = np.random.default_rng(7)
    counts = {"aaaaaaa": 500, "aaaaaaaa": 40, "aaaaaaaab": 4, "Résumées": 90, "résuméés": 3, "once more": 5, "single": 9, "x" * 3000: 20, "x" * 2999 + "y": 2}
    for stem in ("internationale", "internal", "keyboards"):
        for _ in range(25):
            at = random.integers(len(stem))
            edited = stem[:at] + random.choice(["", "q", "é", stem[at] * 2]) + stem[at + 1 :]
            counts[edited] = int(random.choice([1, 2, 3, 30, 400]))
    texts = [(1, f"{word}, " * n, "x") for word, n in counts.items()] + [(None, None, None), (2, "", ""), (2, "", "")]
    found = spelling.spelling_variants(spark.createDataFrame(texts, "doc_id long, text string, word string"))
    seen = Counter()
    for word, n in counts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", word):
            seen[run.translate({c: c + 32 for c in range(65, 91)})] += n
    got = {tuple(r) for r in found.collect()}
    want = _variants({w: n for w, n in seen.items() if n >= 2 and len(w) >= 7})
    assert sorted(got - want, key=str) == sorted(want - got, key=str)


def test_spelling_of_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0


@pytest.mark.parametrize("piece", [1, 9, 1 << 20])
def test_words_do_not_depend_on_the_piece_size(monkeypatch, piece):
    monkeypatch.setattr(spelling, "_CHARS_AT_ONCE", piece)
    assert [w for part in spelling.long_words("Ordinary WORDSÉ, andlongerones! short") for w in part] == ["ordinary", "andlongerones"]
