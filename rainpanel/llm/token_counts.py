"""Count tokens of texts that are being edited, without encoding them again.

A text is kept as its pre-token pieces, which encode one by one.  Leaves of a segment tree hold
runs of pieces; every inner node holds the characters and tokens below it.  An edit finds its
leaves from the character sums, splits and encodes only the pieces that it touches and one more
on either side, since a piece can join its neighbour, and updates the sums above them.

A null text counts as empty: no tokens and no edits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from rainpanel.llm.tokenizing import Encoder, encoder

#: Pieces in a leaf when the tree is built.
LEAF = 32
#: What is replaced in texts before training: its name, signs that only texts with it hold (in
#: any case), and its pattern.  Numbers have no such sign, but a pattern that starts with one is
#: found fast, so what may not stand before a number is tested after its first character.
PERSONAL = (
    ("email", ("@",), r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+"),
    ("secret", ("passw", "secret", "token", "_key"), r"(?i:password|passwd|secret|token|api_key)\s*[=:]\s*\S+"),
    ("address", ("",), r"\d(?<!\w.)\d{0,2}(?:\.\d{1,3}){3}\b"),
    ("phone", ("",), r"[+\d](?<![\w.].)(?:(?<!\+)[\d ()-]|\d)[\d ()-]{6,}\d(?!\.?\w)"),
)
_PERSONAL = [(name, signs, re.compile(pattern)) for name, signs, pattern in PERSONAL]
RESULT = "n_tokens long, n_edits long, n_encoded long, n_tokens_after long"


class CountedText:
    """A text with its token count, which edits keep up to date."""

    def __init__(self, text: str, encode: Encoder):
        self.encode = encode
        pieces = encode.pieces(text)
        sizes = self._tokens(pieces)
        self.leaves = [list(zip(pieces[i:i + LEAF], sizes[i:i + LEAF]))
                       for i in range(0, len(pieces), LEAF)] or [[]]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.sums = [(0, 0)] * (2 * self.width)
        self.encoded = 0
        for i in range(len(self.leaves)):
            self.sums[self.width + i] = self._sum(i)
        for node in range(self.width - 1, 0, -1):
            self._add(node)

    def _tokens(self, pieces: list[str]) -> list[int]:
        size = self.encode.dtype.itemsize
        return [len(ids) // size for ids in self.encode.encode_pieces(pieces)]

    def _sum(self, leaf: int) -> tuple[int, int]:
        return sum(len(piece) for piece, _ in self.leaves[leaf]), sum(n for _, n in self.leaves[leaf])

    def _add(self, node: int) -> None:
        a, b = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = a[0] + b[0], a[1] + b[1]

    @property
    def n_tokens(self) -> int:
        return self.sums[1][1]

    @property
    def text(self) -> str:
        return "".join(piece for leaf in self.leaves for piece, _ in leaf)

    def _find(self, at: int) -> tuple[int, int, int]:
        """Leaf and piece that hold character ``at``, and where that piece starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if at >= start + self.sums[node][0] and self.sums[node + 1][0]:
                start += self.sums[node][0]
                node += 1
        leaf = node - self.width
        for i, (piece, _) in enumerate(self.leaves[leaf]):
            if at < start + len(piece) or i == len(self.leaves[leaf]) - 1:
                return leaf, i, start
            start += len(piece)
        return leaf, 0, start

    def _beside(self, leaf: int, piece: int, step: int) -> tuple[int, int] | None:
        """The next piece in the direction ``step``, over empty leaves."""
        piece += step
        while not 0 <= piece < len(self.leaves[leaf]):
            leaf += step
            if not 0 <= leaf < len(self.leaves):
                return None
            piece = 0 if step > 0 else len(self.leaves[leaf]) - 1
        return leaf, piece

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``."""
        leaf, piece, place = self._find(start)
        last = self._find(max(start, end - 1))[:2]
        if before := self._beside(leaf, piece, -1):
            leaf, piece = before
            place -= len(self.leaves[leaf][piece][0])
        last = self._beside(*last, 1) or last
        touched = range(leaf, last[0] + 1)
        ends = {i: last[1] + 1 if i == last[0] else len(self.leaves[i]) for i in touched}
        begins = {i: piece if i == leaf else 0 for i in touched}
        old = "".join(p for i in touched for p, _ in self.leaves[i][begins[i]:ends[i]])
        pieces = self.encode.pieces(old[:start - place] + new + old[end - place:])
        self.encoded += len(pieces)
        for i in touched:
            found = list(zip(pieces, self._tokens(pieces))) if i == leaf else []
            self.leaves[i][begins[i]:ends[i]] = found
            self.sums[self.width + i] = self._sum(i)
        nodes = {(self.width + i) // 2 for i in touched}
        while nodes - {0}:
            for node in nodes:
                self._add(node)
            nodes = {node // 2 for node in nodes if node > 1}


def redactions(text: str) -> Iterator[tuple[int, int, str]]:
    """Edits that replace personal data and secrets by their kind, in order; of two that overlap,
    the one that starts first, and what the other still finds after it."""
    folded, place = text.casefold(), 0
    waiting = [(-1, i, -1) for i, (_, signs, _) in enumerate(_PERSONAL) if any(sign in folded for sign in signs)]
    while waiting:
        start, i, end = heappop(waiting)
        name, _, pattern = _PERSONAL[i]
        if start >= place:
            yield start, end, f"<{name}>"
            place = end
        if found := pattern.search(text, place):
            heappush(waiting, (found.start(), i, found.end()))


def counts(tokenizer: str, edits: Callable[[str], Iterable[tuple[int, int, str]]] = redactions) -> Column:
    """Tokens of ``text`` before and after ``edits`` (start, end and new text, in order and
    apart), the number of edits and of pieces encoded for them, as a struct."""

    @F.pandas_udf(RESULT)
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer)
        size = encode.dtype.itemsize
        for texts in batches:
            rows = []
            for text in texts:
                text = text or ""
                changes = list(edits(text))
                if not changes:
                    n = len(encode.encode(text)) // size
                    rows.append((n, 0, 0, n))
                    continue
                counted, moved = CountedText(text, encode), 0
                n = counted.n_tokens
                for start, end, new in changes:
                    counted.replace(start + moved, end + moved, new)
                    moved += len(new) - (end - start)
                rows.append((n, len(changes), counted.encoded, counted.n_tokens))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_edits", "n_encoded", "n_tokens_after"])

    return count("text")
