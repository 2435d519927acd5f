"""Copies, near copies, repeated passages and fingerprints against brute force."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicklake.llm import components, exact_copies, fingerprints, passages, similar_texts
from clicklake.llm.components import connected_components

LOWEST = -(2**63)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies in other cases, edited copies, shared passages, short, empty, null and repeated rows."""
    chance = random.Random(5)
    word = lambda: "".join(chance.choices("abcdeé", k=4))
    passage = [word() for _ in range(60)]
    found = []
    for i in range(40):
        words = [word() for _ in range(chance.choice([3, 30, 120]))]
        found.append(" ".join(words))
        found.append(" ".join(words).upper())
        edited = list(words)
        edited[len(edited) // 2] = "changed"
        found.append("\n".join(edited))
        if i % 3 == 0:
            found.append(" ".join(words[:20] + passage + words[20:]))
    found += [None, "", " \t", "one", "one", "same " * 200]
    numbered = [(i, t) for i, t in enumerate(found)]
    return [*numbered, numbered[4], numbered[4], (None, found[0]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    clash = [(d, t, "x", 1) for d, t in rows]
    return spark.createDataFrame(clash, "doc_id long, text string, node string, passages int").repartition(3)


def test_words_of_opposite_patterns_are_different(spark):
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    opposite = pattern.translate({97: 98, 98: 97})
    table = spark.createDataFrame([(1, " ".join([pattern] * 6)), (2, " ".join([opposite] * 6))], "doc_id long, text string")
    assert [r["n_removed"] for r in passages.without_repeated_passages(table, 5).select("passages.*").collect()] == [0, 0]
    assert {r["component_id"] for r in similar_texts.similar_groups(table).collect()} == {1, 2}


def _plain(rows):
    return [(LOWEST if d is None else d, t or "") for d, t in rows]


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_exact_copies(docs, rows):
    groups: dict[str, list[int]] = {}
    for doc, text in _plain(rows):
        groups.setdefault(_lower(text), []).append(doc)
    want = sorted((d, max(groups[_lower(t)]), len(groups[_lower(t)]), sha256(_lower(t).encode()).hexdigest()) for d, t in _plain(rows))
    got = exact_copies.with_copies(docs).collect()
    number = lambda v: LOWEST if v is None else v
    assert sorted((number(r["doc_id"]), number(r["keep_id"]), r["group_size"], r["digest"]) for r in got) == want
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got)
    assert exact_copies.without_copies(docs).columns == docs.columns


def test_directory_splits_only_overfull_buckets(spark):
    counts = spark.createDataFrame([(s, {0: 5, 1: 5, 9: 1}.get(s, 0)) for s in range(16)], "slot long, entries long")
    slots = [tuple(r) for r in exact_copies.directory(counts, bits=4, capacity=6).collect()]
    assert sorted(slots) == [(0, 0), (1, 1), (2, 2), (3, 2), *((s, 4) for s in range(4, 8)), *((s, 8) for s in range(8, 16))]


def test_texts_chained_under_one_hash_stay_apart(spark):
    keys = [(i, (i % 5 - 2) << 61, i % 3, str(i % 7)) for i in range(200)]
    frame = spark.createDataFrame(keys, "doc_id long, hash long, length int, digest string")
    index = exact_copies.text_index(frame, capacity=4)
    found = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in index.look_up(frame).collect()}
    groups = {k[1:]: [o[0] for o in keys if o[1:] == k[1:]] for k in keys}
    assert found == {k[0]: (max(groups[k[1:]]), len(groups[k[1:]])) for k in keys}
    assert index.entries.select("bucket").distinct().count() == 5


def test_similar_groups(docs, rows):
    plain = _plain(rows)
    sets = []
    for _, text in plain:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(plain)))
    for i in range(len(plain)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 75 * len(sets[i] | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {r: min(d for (d, _), q in zip(plain, root) if q == r) for r in root}
    want = sorted((d, len(s), least[r]) for (d, _), s, r in zip(plain, sets, root))
    got = similar_texts.similar_groups(docs).collect()
    number = lambda v: LOWEST if v is None else v
    assert sorted((number(r["doc_id"]), r["n_shingles"], number(r["component_id"])) for r in got) == want


def _without_repeats(plain, window):
    """What is left of each (id, text), by comparing all windows as they are."""
    texts = [(d, re.findall(r"[^\x20\x09-\x0D]+", t)) for d, t in plain]
    first: dict[tuple, int] = {}
    for doc, words in texts:
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(doc, first.get(key, doc))
    want = []
    for doc, words in texts:
        gone = {k for i in range(len(words) - window + 1) if first[tuple(words[i : i + window])] < doc for k in range(i, i + window)}
        want.append((doc, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(want)


def test_repeated_passages(docs, rows):
    got = passages.without_repeated_passages(docs.drop("passages"), 12).select("doc_id", "passages.*").collect()
    assert sorted((LOWEST if r[0] is None else r[0], *r[1:]) for r in got) == _without_repeats(_plain(rows), 12)


@pytest.fixture(scope="module")
def phrased():
    """Made-up documents, largest id first, that hold parts of one phrase between words of their own."""
    chance = random.Random(7)
    own = lambda: [f"w{chance.randrange(10**6)}" for _ in range(12)]
    phrase = own() + own() + own()
    return [(i, " ".join(own() + phrase[i % 5 : 14 + i % 23] + own())) for i in reversed(range(90))]


def test_repeated_passages_over_many_batches(spark, phrased):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "3")
    try:
        table = spark.createDataFrame(phrased, "doc_id long, text string")
        got = passages.without_repeated_passages(table, 12).select("doc_id", "passages.*").collect()
    finally:
        spark.conf.set(name, before)
    assert sorted(map(tuple, got)) == _without_repeats(phrased, 12)


#: Made-up words whose hash is smaller than that of nearly any other eight.
LEADING = "n1882 n3049 n4853 n3891 n4615 n2102 n440 n3029"


def _check_in_one_task(spark, texts, window):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = passages.without_repeated_passages(table, window).select("doc_id", "passages.*").collect()
    assert sorted(map(tuple, got)) == _without_repeats(enumerate(texts), window)


def test_windows_whose_hashes_start_alike_differ(spark):
    # the hashes of these two texts agree in their first 40 bits
    _check_in_one_task(spark, [f"{LEADING} n3092 n1761 n471 n668", f"{LEADING} n2864 n2159 n2614 n186"], 12)


def test_edited_word_between_refrains_stays(spark):
    verses = [f"{LEADING} v{i}" for i in range(12)]
    _check_in_one_task(spark, [" ".join(verses), " ".join([*verses[:6], f"{LEADING} edited", *verses[7:]])], 20)


def test_common_phrase_is_spread_over_routes(spark, monkeypatch):
    chance = random.Random(8)
    own = lambda: " ".join(f"w{chance.randrange(10**6)}" for _ in range(12))
    texts = [f"{own()} {LEADING} {own()}" for _ in range(200)]
    texts += [f"{own()} {texts[i]}" for i in range(0, 200, 7)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc long, text string").withColumn("text_key", F.xxhash64("text"))
    routes = passages.routed_windows(table, 12, most=50).where("windows is not null").groupBy("route").agg(F.sum("length").alias("n"))
    assert routes.agg(F.max("n")).first()[0] <= 50
    monkeypatch.setattr(passages.routed_windows, "__defaults__", (12, 50))
    _check_in_one_task(spark, texts, 12)


def test_fingerprints(docs, rows):
    ordered = sorted(_plain(rows), reverse=True)
    want = []
    for i, (doc, text) in enumerate(ordered):
        following = ordered[(i + 1) % len(ordered)][1]
        want.append((doc, len(text), sha256(fingerprints.edited(text, following).encode()).hexdigest(), str(fingerprints.winnow(text))))
    got = fingerprints.fingerprinted(docs).collect()
    assert sorted((LOWEST if r["doc_id"] is None else r["doc_id"], r["n_chars"], r["edited_sha256"], r["fingerprint"]) for r in got) == sorted(want)
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in got)


def test_winnowing_guarantee_and_rightmost_ties():
    chance = random.Random(6)
    text = "".join(chance.choices("abcd ", k=400))
    shared = text[100 : 100 + fingerprints.GRAM + fingerprints.WINDOW - 1]
    other = "z" * 70 + shared + "y" * 90
    assert set(fingerprints.winnow(text).hashes) & set(fingerprints.winnow(other).hashes)
    assert fingerprints.winnow("a" * 100, gram=4, window=10).positions.tolist() == list(range(9, 97))


def _plain_marks(text: str, window: int) -> list[tuple[int, int]]:
    """(position, hash) of the rightmost smallest gram of each window, one window after the other."""
    grams = [text[i : i + fingerprints.GRAM] for i in range(max(1, len(text) - fingerprints.GRAM + 1))]
    hashes = [int(fingerprints.winnow(g).hashes[0]) for g in grams]
    spans = [range(i, min(i + window, len(grams))) for i in range(max(1, len(grams) - window + 1))]
    return sorted({(p, hashes[p]) for p in (min(span, key=lambda i: (hashes[i], -i)) for span in spans)})


def test_marks_equal_plain_windows():
    chance = random.Random(7)
    marks = lambda f: list(zip(f.positions.tolist(), f.hashes.tolist()))
    for size, window in [(1, 8), (9, 8), (512, 8), (513, 16), (1500, 32), (4097, 128), (9000, 128)]:
        text = "".join(chance.choices("ab ", k=size))
        found = fingerprints.winnow(text)
        assert found.window == window and marks(found) == _plain_marks(text, window)
        narrow = fingerprints.winnow(text, window=8)
        assert marks(narrow.widened(window)) == marks(found) and narrow.likeness(found) == 1


def test_fingerprints_are_smaller_than_long_texts():
    letters = "".join(random.Random(2).choices("abcdefghijklmnop ", k=200_000))
    assert len(str(fingerprints.winnow(letters))) < len(letters) / 8
    assert len(str(fingerprints.winnow(letters[:2000]))) < 1000


def test_edited_short_texts_stay_alike():
    chance = random.Random(9)
    letters = lambda n: "".join(chance.choices("abcdefghijklmnop ", k=n))
    for size in range(23, 118):
        text = letters(size)
        assert fingerprints.winnow(text).likeness(fingerprints.winnow(fingerprints.edited(text, letters(200)))) > 0


def test_chance_phrases_make_no_candidate_groups(spark, monkeypatch):
    # made-up documents; each shares one run of five words with the one before and is unlike all others
    chance = random.Random(5)
    own = lambda n: " ".join(f"w{chance.randrange(10**9)}" for _ in range(n))
    links = [own(5) for _ in range(61)]
    texts = [f"{links[i]} {own(30)} {links[i + 1]}" for i in range(60)]
    texts.append(texts[7] + " end")
    sizes = []
    tiled = similar_texts._tiled
    monkeypatch.setattr(similar_texts, "_tiled", lambda nodes, *args: sizes.append(nodes.count()) or tiled(nodes, *args))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in similar_texts.similar_groups(table).collect()}
    assert groups == {**{i: i for i in range(60)}, 60: 7}
    assert sizes == [0, 2]


def test_nodes_that_meet_over_many_batches():
    most = similar_texts._PAIRED_NODES
    rows = [(token, node % 3, 1000 * token + node, 0) for token, size in enumerate([1, 2, 5, most, most + 1, 3 * most, 2]) for node in range(size)]
    rows = sorted(rows + rows[:5])
    table = pa.table(dict(zip(["token", "band", "node", "other"], map(list, zip(*rows)))))
    for size in (1, 7, 100, len(rows)):
        found = [row for batch in similar_texts._candidate_edges(table.to_batches(size)) for row in batch.to_pylist()]
        pairs = {(r["a"], r["b"]) for r in found if not r["grouped"]}
        few = [r for r in set(rows) if r[0] in (0, 1, 2, 3, 6)]
        assert pairs == {(min(x[2], y[2]), max(x[2], y[2])) for x in few for y in few if x[0] == y[0] and x[2] != y[2] and abs(x[1] - y[1]) <= 1}
        joined = {r[n] for r in found if r["grouped"] for n in "ab"}
        assert joined == {r[2] for r in rows if r[0] in (4, 5)}


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51), (60, 60), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(31)}, 50: 50, 51: 50}


def test_rounds_plan_few_shuffles(spark, monkeypatch):
    planned = []
    stored = components.stored

    def counted(table, name):
        planned.append(table._jdf.queryExecution().executedPlan().toString().count("Exchange "))
        return stored(table, name)

    monkeypatch.setattr(components, "stored", counted)
    connected_components(spark.createDataFrame([(i, i + 1) for i in range(9)], "a long, b long"))
    assert len(planned) > 2 and max(planned) <= 8  # shuffles, for each of which Spark's driver keeps a thread


def test_only_texts_of_possible_groups_are_shuffled(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("text_key"))
    wanted = rows.where("id % 100 = 0")
    kept = {r["id"] for r in similar_texts._perhaps_in(rows, wanted, "text_key").collect()}
    assert kept >= set(range(0, 20_000, 100)) and len(kept) < 250


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies.with_copies(none).count() == 0
    assert similar_texts.similar_groups(none).count() == 0
    assert passages.without_repeated_passages(none).count() == 0
    assert fingerprints.fingerprinted(none).count() == 0
