"""Find passages of test items in documents, by Wu-Manber multi-pattern search.

A test item contributes every window of ten consecutive words, or all its words when it has
fewer.  Words are runs of ASCII letters and digits and of any non-ASCII characters, with A-Z
lower-cased.  Texts and windows are compared as words joined by single blanks.

The search looks at the last bytes of a possible occurrence first.  A shift table over blocks
of a few bytes says how far the search can move on when that block ends no window; where it
ends one, the windows filed under it are compared in full.  As windows are long, most bytes are
never looked at.  Windows are kept in tables by length, so a short item does not shorten the
shifts of the others.

The test items go to the executors in blocks of at most ``BLOCK_BYTES`` of text, so any number
of them can be searched for; every document is compared with every block.

A null or empty text has no words and no hits; an item without words is never found.  Items
with equal ids count once.  An item without an id marks words, but is not listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
BLOCK_BYTES = 8 << 20
#: Bytes of a block in the shift tables.
BLOCK = 8
AT_ONCE = 100_000

_WORD_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
FOUND = "n_words long, n_hit long, starts array<long>, ends array<long>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class _Table:
    """Windows of similar length within one text: shifts by the hash of a block, and windows by the
    hash of their first ``reach`` bytes.  Windows are numbers into the text, in order of their starts."""

    def __init__(self, text: bytes, starts: np.ndarray, ends: np.ndarray, items: np.ndarray):
        self.text, self.starts, self.ends, self.items = text, starts, ends, items
        self.reach = reach = int((ends - starts).min())
        self.block = block = min(BLOCK, reach)
        places = np.arange(len(text) + 1)
        # Of the windows whose first bytes reach a place, the earliest ends soonest after it.
        start = np.append(starts, len(text) + 1)[np.searchsorted(starts, places - reach)]
        used = np.flatnonzero(start + block <= places)
        moves = start[used] + reach - used
        self.mask = mask = (1 << (2 * len(used)).bit_length()) - 1
        self.shifts = shifts = bytearray([min(reach - block + 1, 255)]) * (mask + 1)
        for some in range(0, len(used), AT_ONCE):
            for end, move in zip(used[some:some + AT_ONCE].tolist(), moves[some:some + AT_ONCE].tolist()):
                slot = hash(text[end - block:end]) & mask
                if move < shifts[slot]:
                    shifts[slot] = move
        self.first: dict[int, int] = {}
        self.following = np.full(len(starts), -1, "i4")
        for i, start in enumerate(starts):
            key = hash(text[start:start + reach])
            self.following[i] = self.first.get(key, -1)
            self.first[key] = i

    def search(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, number of words and item of each occurrence in ``text``."""
        reach, block, shifts, mask = self.reach, self.block, self.shifts, self.mask
        end, size = reach, len(text)
        while end <= size:
            shift = shifts[hash(text[end - block:end]) & mask]
            if shift:
                end += shift
                continue
            start = end - reach
            i = self.first.get(hash(text[start:end]), -1)
            while i >= 0:
                window = self.text[self.starts[i]:self.ends[i]]
                if text.startswith(window, start):
                    yield start, window.count(b" ") - 1, self.items[i]
                i = self.following[i]
            end += 1


class Matcher:
    """All windows of a list of (item id, text)."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.ids = [item for item, _ in items]
        texts, windows, place = [], [], 0
        for i, (_, text) in enumerate(items):
            if words := words_of(text):
                texts.append(b" %s " % b" ".join(words))
                blanks = place + np.flatnonzero(np.frombuffer(texts[-1], "u1") == 32)
                width = min(WINDOW, len(words))
                windows.append(np.stack([blanks[:-width], blanks[width:] + 1, np.full(len(blanks) - width, i)]))
                place += len(texts[-1])
        self.tables = []
        if windows:
            text, found = b"".join(texts), np.concatenate(windows, axis=1)
            sizes = np.frexp(found[1] - found[0])[1]
            self.tables = [_Table(text, *found[:, sizes == size]) for size in np.unique(sizes)]

    def find(self, words: list[bytes], hit: np.ndarray, items: set) -> None:
        """Mark the words inside occurrences in ``hit`` and add the items found."""
        text = b" %s " % b" ".join(words)
        blanks = None
        for table in self.tables:
            for start, n_words, item in table.search(text):
                if blanks is None:
                    blanks = np.flatnonzero(np.frombuffer(text, "u1") == 32)
                first = int(np.searchsorted(blanks, start))
                hit[first:first + n_words] = True
                items.add(self.ids[item])


@lru_cache(maxsize=1)
def _matcher(block) -> Matcher:
    return Matcher(block.value)


def _blocks(tests: DataFrame) -> list:
    """The items as broadcasts, each of about ``BLOCK_BYTES`` of text at most."""
    spark = tests.sparkSession
    items = tests.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // (BLOCK_BYTES // 2)) if size > BLOCK_BYTES else 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return [spark.sparkContext.broadcast([tuple(row) for row in items.filter(block == i).collect()])
            for i in range(n)]


def passages(tests: DataFrame) -> Column:
    """What of ``tests`` (item_id, text) the column ``text`` holds, as a struct.

    n_words and n_hit count its words and those inside occurrences; starts and ends are the
    word ranges hit (end excluded); items lists the ids of the items found, as ordered strings.
    """
    blocks = _blocks(tests)

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [words_of(text) for text in batch]
            hits, items = [np.zeros(len(words), bool) for words in texts], [set() for _ in texts]
            for block in blocks:
                find = _matcher(block).find
                for found in zip(texts, hits, items):
                    find(*found)
            rows = []
            for words, hit, found in zip(texts, hits, items):
                edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])))) if found else hit[:0]
                rows.append((len(words), int(hit.sum()), edges[::2].astype("i8"), edges[1::2].astype("i8"),
                             sorted(found - {None})))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "starts", "ends", "items"])

    return search.asNondeterministic()("text")


def clean(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """The documents that hold no window of any test item."""
    columns = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), "text")
    return rows.withColumn("_found", passages(tests)).filter("_found.n_hit = 0").select("_row.*")
