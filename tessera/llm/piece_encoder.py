"""Encoding text with a ready-made tokenizer, one distinct piece at a time."""

from __future__ import annotations

import functools
import json
import re

import numpy as np
from tokenizers import Tokenizer

# White space as the byte-level pre-tokenizer sees it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
SPACE_RUN = re.compile(r"\s\s")
RARE_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
# Byte-level vocabularies write these bytes as other characters, a space among them.
BYTE_NAMES = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
SPACE_BYTE = chr(BYTE_NAMES[32])
# Latin, Greek, Cyrillic and Han letters that every version of Unicode has as letters.
is_word = re.compile("[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ一-龥]+").fullmatch
# ASCII marks after letters never stick to them; an apostrophe may.
LETTERS_THEN_MARKS = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]+)")


def has_space_run(text: str) -> bool:
    """Whether two characters of white space meet; plain searches settle it for most texts."""
    if "  " in text or "\n\n" in text or " \n" in text or "\n " in text:
        return True
    return any(map(text.__contains__, RARE_SPACE)) and SPACE_RUN.search(text) is not None


class _Pieces(dict):
    """Encoded pieces by their text; a missing piece is taken from ``earlier`` pieces or encoded."""

    def __init__(self, encoder: PieceEncoder, lead: str, earlier: dict[str, bytes]):
        super().__init__()
        self.encoder, self.lead, self.earlier = encoder, lead, earlier

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.earlier and self.earlier.pop(piece, None) or self.encoder.encode_piece(self.lead, piece)
        return ids

    def renewed(self) -> _Pieces:
        """An empty cache that still finds these pieces, but none from before them."""
        self.earlier = {}
        return _Pieces(self.encoder, self.lead, self)


class PieceEncoder:
    """Gives the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, faster.

    A byte-level BPE tokenizer never merges across the start of white space
    or from letters into punctuation, so texts are cut there and each
    distinct piece goes through the tokenizer once. The cache holds about
    ``cache_size`` pieces: once half of them are new, those that were not
    asked for since the last time are forgotten. Tokenizers of another kind
    encode whole texts.
    """

    def __init__(self, definition: str, cache_size: int = 500_000):
        spec = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        before = spec.get("pre_tokenizer") or {}
        self.cuts = (
            before.get("type") == "ByteLevel" and before.get("use_regex", True)
            and not before.get("add_prefix_space") and not spec.get("normalizer")
        )
        self.added = [token["content"] for token in spec.get("added_tokens", [])]
        self.cache_size = cache_size
        self.model = self.tokenizer.model
        self.id_bytes = [i.to_bytes(self.dtype.itemsize, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.spaced, self.bare = _Pieces(self, " ", {}), _Pieces(self, "", {})

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian integers of type ``self.dtype``."""
        if not self.cuts or any(token in text for token in self.added):
            return self._plain(text)
        if len(self.spaced) + len(self.bare) > self.cache_size // 2:
            self.spaced, self.bare = self.spaced.renewed(), self.bare.renewed()
        if has_space_run(text):
            return b"".join(map(self.bare.__getitem__, PIECE.findall(text)))
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append(self.bare[first] + b"".join(map(self.spaced.__getitem__, rest)))
        return self.bare["\n"].join(lines)

    def encode_piece(self, lead: str, piece: str) -> bytes:
        if is_word(piece) or piece.isascii() and piece.isdigit():
            # One pre-token; it can go straight to the merges.
            if not piece.isascii():
                piece = piece.encode().decode("latin-1").translate(BYTE_NAMES)
            tokens = self.model.tokenize(SPACE_BYTE + piece if lead else piece)
            return b"".join([self.id_bytes[token.id] for token in tokens])
        if piece.isalpha():
            return self._plain(lead + piece)
        if marked := LETTERS_THEN_MARKS.fullmatch(piece):
            return (self.spaced if lead else self.bare)[marked[1]] + self.bare[marked[2]]
        parts = PIECE.findall(lead + piece)
        if len(parts) > 1:
            return b"".join(self.spaced[p[1:]] if p[0] == " " and p[1:2].strip() else self.bare[p] for p in parts)
        if piece[:1] == "\n" and piece[1:2].strip():
            return self.bare["\n"] + self.bare[piece[1:]]
        return self._plain(lead + piece)

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()


@functools.lru_cache(maxsize=1)
def piece_encoder(definition: str) -> PieceEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return PieceEncoder(definition)
