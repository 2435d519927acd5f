"""Byte-pair encoding of a lower-casing word tokenizer, many words at a time.

Reads the tokenizer's JSON file (the format of the ``tokenizers`` library) and
gives the ids that library gives. Texts are cut into pre-tokens with numpy;
each distinct pre-token is encoded once per Python worker. Texts holding
characters that normalization may compose, expand or reorder, or that may hold
a special token's string, go through the library itself.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

from clicklake.llm.text_arrays import Block, SpanTable, runs

_SPACE, _LETTER, _NUMBER, _OTHER, _UNUSUAL = range(5)
_NO_MERGE = np.iinfo(np.int64).max
_LONGEST_MERGED = 48

# Ranges where every character stays itself under canonical composition, apart
# from those that _tables() finds to change: Latin to Cyrillic without combining
# marks, general punctuation, currency signs, kana, Han and Hangul syllables.
_PLAIN_RANGES = (
    (0x20, 0x7F), (0x09, 0x0E), (0xA0, 0x300), (0x370, 0x483), (0x48A, 0x530), (0x2010, 0x2028),
    (0x2030, 0x205F), (0x20A0, 0x20C0), (0x3000, 0x3003), (0x3041, 0x3097), (0x4E00, 0x9FA6), (0xAC00, 0xD7A4),
)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and lower-case form of every code point."""
    kind = np.full(0x110000, _UNUSUAL, np.uint8)
    lower = np.arange(0x110000, dtype=np.uint32)
    patterns = ((_SPACE, r"\s"), (_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_OTHER, r"[^\s\p{L}\p{N}]"))
    for first, last in _PLAIN_RANGES:
        chars = [c for c in map(chr, range(first, last)) if unicodedata.is_normalized("NFC", c) and len(c.lower()) == 1]
        for c in chars:
            lower[ord(c)] = ord(c.lower())
        for value, pattern in patterns:
            kind[[ord(c) for c in regex.findall(pattern, "".join(chars))]] = value
    return kind, lower


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder for one tokenizer file; keep one per worker through :func:`load`."""

    def __init__(self, spec: str):
        model = json.loads(spec)["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.specials = [t["content"] for t in json.loads(spec)["added_tokens"]]
        letters = byte_alphabet()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + suffix] for c in letters])
        self.size = len(vocab)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges])
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.to_byte = {c: b for b, c in enumerate(letters)}
        self.whole = self._whole_tokens(vocab, suffix)
        self.ids = SpanTable(self.merge_words)
        self.counts = SpanTable(self.count_words)

    def _whole_tokens(self, vocab: dict[str, int], suffix: str) -> dict[str, int]:
        """Vocabulary strings proved, by merging each, to encode alone as their one token."""
        strings = {}
        for piece, token in vocab.items():
            if piece.endswith(suffix) and piece != suffix and all(c in self.to_byte for c in piece[: -len(suffix)]):
                raw = bytes(self.to_byte[c] for c in piece[: -len(suffix)])
                try:
                    strings[raw.decode()] = token
                except UnicodeDecodeError:  # part of a character: never a pre-token
                    continue
        found = self.merge_words(list(strings))
        return {word: token for (word, token), ids in zip(strings.items(), found) if ids == token.to_bytes(4, "little")}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair; ``_NO_MERGE`` where there is none or a side is missing (-1)."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        good = (self.pairs[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(good, self.ranks[at], _NO_MERGE)

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Ids of each pre-token by repeated merging of its best-ranked pair, leftmost first.

        Ids are little-endian unsigned 32-bit integers.
        """
        raw = [w.encode() for w in words]
        out: list = [None] * len(raw)
        length = np.array([len(r) for r in raw], np.int64)
        for low, high in ((0, 8), (8, 12), (12, 20), (20, _LONGEST_MERGED)):
            at = np.flatnonzero((length > low) & (length <= high))
            for part in np.array_split(at, max(1, len(at) // 20_000)):
                if len(part):
                    self._merge(raw, part, length[part], high, out)
        alphabet = byte_alphabet()
        for i in np.flatnonzero(length > _LONGEST_MERGED).tolist():
            out[i] = np.array([t.id for t in self.library.model.tokenize("".join(alphabet[b] for b in raw[i]))], "<u4").tobytes()
        return out

    def _merge(self, raw: list[bytes], part: np.ndarray, length: np.ndarray, width: int, out: list) -> None:
        flat = np.frombuffer(b"".join(raw[i].ljust(width, b"\0") for i in part.tolist()), np.uint8).reshape(-1, width)
        column = np.arange(width)
        tokens = np.where(column < length[:, None], self.inner[flat], -1)
        rows = np.arange(len(part))
        tokens[rows, length - 1] = self.last[flat[rows, length - 1]]
        tokens = np.concatenate([tokens, np.full((len(part), 1), -1)], axis=1)
        rank = self._rank(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(-1, width)
        live = rows
        while len(live):
            best = rank.argmin(axis=1)
            here = np.arange(len(live))
            value = rank[here, best]
            go = value != _NO_MERGE
            if not go.all():
                done = tokens[~go]
                flat = done[done >= 0].astype("<u4").tobytes()
                ends = np.cumsum((done >= 0).sum(axis=1) * 4).tolist()
                for i, start, end in zip(part[live[~go]].tolist(), [0, *ends], ends):
                    out[i] = flat[start:end]
                live, tokens, rank, best, value = live[go], tokens[go], rank[go], best[go], value[go]
                here = np.arange(len(live))
                if not len(live):
                    return
            after = column[None, :] > best[:, None]
            tokens[:, :-1] = np.where(after, tokens[:, 1:], tokens[:, :-1])
            rank[:, :-1] = np.where(after[:, :-1], rank[:, 1:], rank[:, :-1])
            tokens[here, best] = self.merged[value]
            rank[here, best] = self._rank(tokens[here, best], tokens[here, best + 1])
            left = np.maximum(best - 1, 0)
            before = self._rank(np.where(best > 0, tokens[here, left], -1), tokens[here, best])
            rank[here, left] = np.where(best > 0, before, rank[here, left])

    def count_words(self, words: list[str]) -> list[int]:
        """Tokens of each pre-token: one for whole tokens, by merging for the rest."""
        rest = [w for w in words if w not in self.whole]
        merged = {w: len(ids) // 4 for w, ids in zip(rest, self.merge_words(rest))}
        return [merged.get(w, 1) for w in words]

    def pre_tokens(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Lower-cased points, starts and ends of the pre-tokens, and which texts need the library.

        Pre-tokens are runs of letters, single digits, runs of other signs, and
        the endings 's 't 'm 'd 're 've 'll where an apostrophe stands alone.
        """
        kinds, lower = _tables()
        kind = kinds[block.points]
        points = lower[block.points]
        odd = np.zeros(len(block.texts), bool)
        odd[np.searchsorted(block.bounds, np.flatnonzero(kind == _UNUSUAL), "right") - 1] = True
        odd |= [any(s in t for s in self.specials) if "<" in t else False for t in block.texts]
        change = np.ones(len(kind) + 1, bool)
        change[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER)
        change[block.bounds] = True
        edge = np.flatnonzero(change)
        start, end = edge[:-1].copy(), edge[1:].copy()
        alone = np.flatnonzero((points[start] == 39) & (end - start == 1))
        alone = alone[(alone + 1 < len(start)) & ~np.isin(end[alone], block.bounds)]
        if len(alone):
            alone = alone[kind[end[alone]] == _LETTER]
            first = points[end[alone]]
            second = np.where(end[alone + 1] - start[alone + 1] > 1, points[np.minimum(end[alone] + 1, len(points) - 1)], 0)
            taken = np.isin(first, [ord(c) for c in "stmd"]).astype(np.int64)
            for a, b in ("re", "ve", "ll"):
                taken[(first == ord(a)) & (second == ord(b))] = 2
            end[alone] += taken
            start[alone + 1] += taken
        keep = (kind[np.minimum(start, len(kind) - 1)] != _SPACE) & (end > start)
        return points, start[keep], end[keep], odd

    def token_counts(self, block: Block) -> np.ndarray:
        """Number of tokens of each text."""
        points, start, end, odd = self.pre_tokens(block)
        found, own = self.counts.look_up(points, start, end)
        sums = np.zeros(len(start) + 1, np.int64)
        np.cumsum(np.array(found, np.int64)[own], out=sums[1:])
        counts = np.diff(sums[np.searchsorted(start, block.bounds)])
        for i in np.flatnonzero(odd).tolist():
            counts[i] = len(self.library.encode(block.texts[i], add_special_tokens=False))
        return counts

    def token_ids(self, block: Block) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        points, start, end, odd = self.pre_tokens(block)
        found, own = self.ids.look_up(points, start, end)
        pieces = np.array([*found, None], object)[own].tolist()
        first = np.searchsorted(start, block.bounds).tolist()
        return [
            np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes() if odd[i] else b"".join(pieces[first[i] : first[i + 1]])
            for i, text in enumerate(block.texts)
        ]


@lru_cache(maxsize=1)
def load(spec: str) -> WordBpe:
    """The worker's encoder for a tokenizer file's content."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordBpe(spec)


def read_spec(folder: str | None, name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR.

    Read once where the job is defined and sent along with it, so executors
    need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
