"""Sentence-piece byte-pair encoding and decoding through a table of last tokens.

Byte-pair encoding gives every prefix of a string one encoding, so one last
token. A sequence of tokens is the encoding of its text exactly when every
neighbouring pair is, on its own, the encoding of the pair's text. Both facts
together replace merging: an automaton reports the vocabulary pieces that end
at each position; the one compatible with the last token of the prefix before
it is that position's last token; and the ids are read off backwards.

Reads models of kind BPE with identity normalization and byte fallback.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from clicklake.llm.text_arrays import Block, SpanTable, blocks, values

_MARK = "▁"
_NARROW = 1024
_PAIRS_KEPT = 1_000_000


class PieceBpe:
    """Encoder and decoder for one model; keep one per worker through :func:`load`."""

    def __init__(self, content: bytes):
        model = model_format.ModelProto.FromString(content)
        kinds = model_format.ModelProto.SentencePiece
        if model.normalizer_spec.name != "identity" or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models with identity normalization are supported")
        self.library = SentencePieceProcessor(model_proto=content)
        self.prefix = _MARK if model.normalizer_spec.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.score = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.fallback = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.bytes = np.array([self._surface(p, kinds) for p in model.pieces], object)
        self.steps: dict[str, list] = {}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            parts, steps = self._merges(piece)
            if len(parts) == 1:  # other pieces never come out of an encoding
                self.steps[piece] = steps
                self.matches.add_word(piece, (piece, len(piece)))
        self.matches.make_automaton()
        self.alone = {piece: self.ids[piece].to_bytes(4, "little") for piece in self.steps}
        self.signs = {piece for piece in self.steps if len(piece) == 1}
        self.partners: dict[str, dict[str, bool]] = {piece: {} for piece in ("", *self.steps)}
        self.tested = 0
        self.joined = self._joined_signs()
        self.spans = SpanTable(self.encode_spans)

    @staticmethod
    def _surface(piece, kinds) -> bytes:
        if piece.type == kinds.BYTE:
            return bytes([int(piece.piece[3:5], 16)])
        if piece.type == kinds.CONTROL:
            return b""
        return " ⁇ ".encode() if piece.type == kinds.UNKNOWN else piece.piece.replace(_MARK, " ").encode()

    def _merges(self, text: str) -> tuple[list[str], list[tuple[float, str, str]]]:
        """Merge one short text: its final parts, and per merge the score and the outer parts after it."""
        parts, steps = list(text), []
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            steps.append((best, parts[0], parts[-1]))
        return parts, steps

    def _compatible(self, left: str, right: str) -> bool:
        """Whether the text of two pieces is encoded as just these two.

        Follows the merges of both, best score first, and looks whether the
        parts that meet in the middle would ever be merged before them.
        """
        ours, theirs = self.steps[left], self.steps[right]
        i = j = 0
        end, begin = left[-1], right[0]
        while True:
            across = self.score.get(end + begin, -np.inf)
            a = ours[i][0] if i < len(ours) else -np.inf
            b = theirs[j][0] if j < len(theirs) else -np.inf
            if across > -np.inf and across > a and across >= b:
                return False
            if a == b == -np.inf:
                return True
            if a >= b:
                end = ours[i][2]
                i += 1
            else:
                begin = theirs[j][1]
                j += 1

    def _joined_signs(self) -> np.ndarray:
        """Which neighbouring characters stand together in some piece; all others are never merged.

        The last row and column stand for every character that has no row of
        its own and count as joined.
        """
        joined = np.zeros((_NARROW, _NARROW), bool)
        joined[-1, :] = joined[:, -1] = True
        for piece in self.steps:
            codes = self._narrow(np.array([ord(c) for c in piece], np.uint32))
            joined[codes[:-1], codes[1:]] = True
        return joined

    @staticmethod
    def _narrow(points: np.ndarray) -> np.ndarray:
        return np.where(points == ord(_MARK), 0, np.where(points == 0, _NARROW - 1, np.minimum(points, _NARROW - 1)))

    def encode_spans(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if self.tested > _PAIRS_KEPT:
            self.partners = {piece: {} for piece in self.partners}
            self.tested = 0
        whole, known = self.alone, self.signs.issuperset
        return [whole.get(t) or (self._encode(t) if known(t) else self._encode_mixed(t)) for t in texts]

    def _encode_mixed(self, text: str) -> bytes:
        """A text with characters outside the vocabulary: these fall back to bytes and part the rest."""
        parts = []
        for known, run in groupby(text, self.signs.__contains__):
            part = "".join(run)
            parts.append(self._encode(part) if known else np.array([self.fallback[b] for b in part.encode()], "<u4").tobytes())
        return b"".join(parts)

    def _encode(self, text: str) -> bytes:
        """Fill the table of last tokens from left to right, then read the ids off from the end.

        ``right[i]`` holds what is known of the pairs that the last token of the
        first i characters starts: right partner to whether they are compatible.
        """
        last: list[str | None] = [None] * len(text)
        right: list[dict[str, bool] | None] = [None] * (len(text) + 1)
        right[0] = self.partners[""]
        for end, (piece, size) in self.matches.iter(text):
            if last[end] is not None:  # a position has one last token
                continue
            pairs = right[end + 1 - size]
            if pairs is None:
                continue
            fits = pairs.get(piece)
            if fits is None:
                fits = pairs[piece] = end + 1 == size or self._compatible(last[end - size], piece)
                self.tested += 1
            if fits:
                last[end] = piece
                right[end + 1] = self.partners[piece]
        ids = []
        at = len(text)
        while at:
            piece = last[at - 1]
            ids.append(self.alone[piece])
            at -= len(piece)
        return b"".join(reversed(ids))

    def token_ids(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Ids of each text (none for a null) as little-endian unsigned 32-bit integers."""
        marked = (self.prefix + t if t else "" for t in values(texts))
        return [ids for block in blocks(marked) for ids in self._block_ids(block)]

    def _block_ids(self, block: Block) -> list[bytes]:
        points = np.where(block.points == 0x20, np.uint32(ord(_MARK)), block.points)
        codes = self._narrow(points)
        cut = np.ones(len(points) + 1, bool)
        cut[1:-1] = ~self.joined[codes[:-1], codes[1:]]
        cut[block.bounds] = True
        edge = np.flatnonzero(cut)
        found, own = self.spans.look_up(points, edge[:-1], edge[1:])
        pieces = np.array([*found, None], object)[own].tolist()
        first = np.searchsorted(edge, block.bounds).tolist()
        return [b"".join(pieces[a:b]) for a, b in zip(first, first[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of one text's ids, as the library's own decoding gives it."""
        raw = b"".join(self.bytes[ids].tolist())
        try:
            return raw.decode()[len(self.prefix) if raw[:1] == b" " else 0 :]
        except UnicodeDecodeError:  # ids that no text has: bytes cut out of a character
            return self.library.decode(ids.tolist())


@lru_cache(maxsize=1)
def load(content: bytes) -> PieceBpe:
    """The worker's encoder for a model file's content."""
    return PieceBpe(content)


def read_model(folder: str | None, name: str = "piece_bpe_32k.model") -> bytes:
    """Content of a model file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
