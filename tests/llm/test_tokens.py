"""Token counts, piece encoding and packing agree with the tokenizers' own libraries."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklake.llm import packing, piece_bpe, piece_tokens, token_counts, word_bpe
from clicklake.llm.text_arrays import blocks

# Letters whose order makes this word and its opposite collide under sums modulo a power of two.
PATTERN = "".join("ab"[i.bit_count() % 2] for i in range(1024))
OPPOSITE = PATTERN.translate({97: 98, 98: 97})

# Made-up texts around the edges of splitting and normalization.
TEXTS = [
    PATTERN, f"{PATTERN} {OPPOSITE}", OPPOSITE,
    None, "", " ", "'", "'s", "It's 'sea --'s it''s 'll re9're 12a", "a<|endoftext|>b <|x|>", "Ünïcode’s ΑΣ İstanbul é 각 日本",
    "\x1cq\x85z y", "x" * 3000, "ab " * 5000, "  two  spaces ", "tab\tnew\nline\r\n", "▁mark </s> \U0001f600 ǅ ſ K", "same", "same",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def test_token_counts_match_the_library(docs):
    spec = word_bpe.read_spec(None)
    library = word_bpe.load(spec).library
    found = docs.select("text", token_counts.token_count(F.col("text"), spec).alias("n")).collect()
    assert len(found) == len(TEXTS)
    assert [r["n"] for r in found] == [len(library.encode(r["text"] or "", add_special_tokens=False)) for r in found]


def test_whole_tokens_encode_alone(spark):
    encoder = word_bpe.load(word_bpe.read_spec(None))
    some = random.Random(1).sample(sorted(encoder.whole), 500)
    assert all(len(encoder.library.model.tokenize("".join(word_bpe.byte_alphabet()[b] for b in w.encode()))) == 1 for w in some)


def test_word_ids_match_the_library(spark):
    encoder = word_bpe.load(word_bpe.read_spec(None))
    found = [np.frombuffer(ids, "<u4").tolist() for block in blocks(TEXTS, 100) for ids in encoder.token_ids(block)]
    assert found == [encoder.library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_piece_ids_and_decoding_match_the_library(docs):
    model = piece_bpe.read_model(None)
    encoder = piece_bpe.load(model)
    encoded = docs.select("text", piece_tokens.encode(F.col("text"), model).alias("ids"))
    for row in encoded.select("text", "ids", piece_tokens.decode(F.col("ids"), model).alias("back")).collect():
        want = encoder.library.encode(row["text"] or "")
        assert row["ids"] == want and row["back"] == encoder.library.decode(want)
    chance = random.Random(2)
    pieces = sorted(encoder.ids)
    mixed = ["".join(chance.choices(pieces, k=10)) for _ in range(2000)]
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder.token_ids(mixed)] == encoder.library.encode(mixed)


def test_packing_places_every_token_once(docs):
    spec = word_bpe.read_spec(None)
    rows = packing.pack_documents(docs, spec, limits=packing.Limits(64, 8, 64)).collect()
    library = word_bpe.load(spec).library
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        pieces.sort()
        assert len(pieces) <= 8 and sum(n for _, n in pieces) <= 64
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
    found = sorted((r["ids_crc32"], r["length"]) for r in rows if r["doc_id"] == 5)
    ids = [*library.encode(TEXTS[5], add_special_tokens=False).ids, 2]
    pieces = sorted((r["start"], r["length"]) for r in rows if r["doc_id"] == 5)
    assert found == sorted((zlib.crc32(np.array(ids[s : s + n], "<u4").tobytes()), n) for s, n in pieces)
    assert sum(n for _, n in pieces) == len(ids)


def test_packer_keeps_all_three_limits():
    chance = random.Random(3)
    limits = packing.Limits(tokens=100, segments=5, loss_tokens=40)
    packer = packing.Packer(limits, pool=16)
    examples = []
    for i in range(300):
        size = chance.choice([1, 3, 20, 90, 250])
        examples.append(packing.Example(i, bytes(4 * size), chance.randrange(size + 1)))
    pieces = [p for e in examples for p in packer.add(e)] + list(packer.finish())
    held: dict[int, list[int]] = {}
    for p in pieces:
        loss = max(0, p.start + p.length - max(p.start, p.example.loss_from))
        total = held.setdefault(p.sequence, [0, 0, 0])
        for k, n in enumerate((p.length, 1, loss)):
            total[k] += n
    assert all(t <= 100 and s <= 5 and n <= 40 for t, s, n in held.values())
    assert sum(p.length for p in pieces) == sum(e.total for e in examples)


@pytest.mark.parametrize(("size", "segments"), [(5, 512), (12, 512), (3, 4096)])
def test_short_examples_fill_sequences(size, segments):
    packer = packing.Packer(packing.Limits(segments=segments))
    held: dict[int, list[int]] = {}
    for i in range(5000):
        for p in packer.add(packing.Example(i, bytes(4 * size))):
            held.setdefault(p.sequence, []).append(p.length)
    assert held and all(len(s) == segments or sum(s) == 4096 for s in held.values())


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, word_bpe.read_spec(None)).count() == 0
    assert none.select(piece_tokens.encode(F.col("text"), piece_bpe.read_model(None))).count() == 0
