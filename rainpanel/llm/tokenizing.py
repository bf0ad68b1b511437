"""Encode texts with a byte-level tokenizer file, paying for each distinct word once.

A byte-level tokenizer splits a text before it merges bytes, and it always splits where a
visible character is followed by white space.  The pieces between such places can be encoded
one by one, so a worker keeps the ids of pieces it has seen.  Tokenizers of any other build
get whole texts.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from functools import lru_cache

import numpy as np

#: White space, as far as it reaches, and the visible characters after it.
PIECES = re.compile(r"\s*\S+|\s+").findall
#: White space to Python's patterns, but not to the tokenizer's.
SEPARATORS = re.compile("[\x1c-\x1f]").search
CACHED_PIECES = 1_500_000


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Token ids of texts, as bytes of one little-endian unsigned integer type."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        with open(path, encoding="utf-8") as file:
            built = json.load(file)
        before = built.get("pre_tokenizer") or {}
        self.by_piece = (built.get("normalizer") is None and before.get("type") == "ByteLevel"
                         and before.get("use_regex", True) and not before.get("add_prefix_space"))
        self.seen: dict[str, bytes] = {}

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        if self.dtype.itemsize == 2 and sys.byteorder == "little":
            return [array("H", x.ids).tobytes() for x in found]  # faster than numpy for short ones
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def pieces(self, text: str) -> list[str]:
        """Parts of ``text`` that can be encoded one by one."""
        return PIECES(text) if self.by_piece and not SEPARATORS(text) else [text] if text else []

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        new = list(set(pieces).difference(self.seen))
        if new:
            if len(self.seen) > CACHED_PIECES:
                self.seen.clear()
                new = list(set(pieces))
            self.seen.update(zip(new, self._plain(new)))
        return list(map(self.seen.__getitem__, pieces))

    def encode(self, text: str | None) -> bytes:
        pieces = self.pieces(text or "")
        if len(pieces) == 1:
            return self._plain(pieces)[0]
        return b"".join(self.encode_pieces(pieces))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this process, so that later tasks find its pieces."""
    return Encoder(path)
