"""Find secrets in documents with one deterministic automaton for all rules.

A rule is a regular expression in two parts: what leads to a secret, and the secret itself.  All
rules are compiled together, by subset construction and minimisation, into one transition array
that reads texts backwards.  A single pass over the bytes of a text then gives every place where
a match of any rule starts.  From those places, and nowhere else, a rule's own automaton reads
forwards to the end of the match.

Of each rule the leftmost matches count, each as long as possible and none overlapping the one
before.  A match whose secret is too short is dropped, but what it covers is not searched again.
Matches of different rules may overlap.  Whole texts are read, however long; a null or empty text
has no secrets.  Equal rows are each searched on their own, and only the text is read.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:long,end:long>>"


@dataclass(frozen=True)
class Rule:
    """Secrets of one kind: the expression ``lead`` and then ``secret``, of ``least`` characters
    or more.  ``any_case`` lets ASCII letters of both match in either case."""

    kind: str
    lead: str
    secret: str
    least: int = 1
    any_case: bool = False


#: Values given to a name such as password, keys of a cloud account, and long hexadecimal runs.
COMMON = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
         "[A-Za-z0-9+/_.=-]+", 6, any_case=True),
    Rule("access", "AKIA", "[A-Z0-9]+", 16),
    Rule("hex", "", "[0-9a-f]{24,}"),
)
#: Tokens of a code host and signed web tokens, which their first characters give away.
PREFIXED = (
    Rule("host_token", "gh[pousr]_", "[A-Za-z0-9]+", 36),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 20),
)
RULES = COMMON + PREFIXED

#: The pieces of an expression: a set, a repetition, an escape or any other character.
_PIECE = re.compile(r"\[[^]]+\]|\{\d+,?\d*\}|\\x[0-9A-Fa-f]{2}|\\.|.", re.S)
_TIMES = {"?": (0, 1), "*": (0, None), "+": (1, None)}


class _Graph:
    """Places joined by steps on a set of bytes (``None``: on nothing)."""

    def __init__(self):
        self.steps: list[list[tuple[frozenset | None, int]]] = []

    def place(self) -> int:
        self.steps.append([])
        return len(self.steps) - 1

    def add(self, tree, start: int, backwards: bool) -> int:
        """Join a way for ``tree`` to ``start`` and return where it ends."""
        kind, *parts = tree
        if kind == "bytes":
            end = self.place()
            self.steps[start].append((parts[0], end))
            return end
        if kind == "all":
            return reduce(lambda at, part: self.add(part, at, backwards),
                          reversed(parts[0]) if backwards else parts[0], start)
        if kind == "any":
            end = self.place()
            for part in parts[0]:
                self.steps[self.add(part, start, backwards)].append((None, end))
            return end
        part, least, most = parts
        for _ in range(least):
            start = self.add(part, start, backwards)
        if most is None:
            loop = self.place()
            self.steps[start].append((None, loop))
            self.steps[self.add(part, loop, backwards)].append((None, loop))
            return loop
        end = self.place()
        for _ in range(most - least):
            self.steps[start].append((None, end))
            start = self.add(part, start, backwards)
        self.steps[start].append((None, end))
        return end


def _parsed(expression: str, any_case: bool):
    """The expression as a tree: bytes, all of several parts, any of them, or one repeated."""

    def one(piece: str) -> int:
        return int(piece[2:], 16) if piece.startswith(r"\x") else ord(piece[-1])

    def both(found: Iterable[int]) -> tuple:
        found = set(found)
        if any_case:
            found |= {b ^ 32 for b in found if chr(b).isalpha()}
        return "bytes", frozenset(found)

    ways = [[[]]]
    for piece in _PIECE.findall(expression):
        parts = ways[-1][-1]
        if piece == "(":
            ways.append([[]])
        elif piece == "|":
            ways[-1].append([])
        elif piece == ")":
            inner = ("any", [("all", way) for way in ways.pop()])
            ways[-1][-1].append(inner)
        elif piece in _TIMES or piece[0] == "{":
            bounds = piece[1:-1].split(",")
            least, most = _TIMES.get(piece) or (int(bounds[0]), int(bounds[-1]) if bounds[-1] else None)
            parts.append(("times", parts.pop(), least, most))
        elif piece[0] == "[" and len(piece) > 1:
            inside = re.findall(r"(\\x..|\\.|.)(?:-(\\x..|\\.|.))?", piece[1:-1])
            parts.append(both(b for low, high in inside for b in range(one(low), one(high or low) + 1)))
        else:
            parts.append(both([one(piece)]))
    return "any", [("all", way) for way in ways.pop()]


class Automaton:
    """All ``expressions`` in one table: ``steps[state][byte]`` is the next state, and bit i of
    ``found[state]`` says that expression i has just been matched.

    With ``anywhere`` a match may start at any byte, else only at the first, and the automaton is
    ``dead`` once none can follow.  ``backwards`` takes the bytes of a text from last to first.
    """

    def __init__(self, expressions: list[tuple[str, bool]], anywhere: bool = False, backwards: bool = False):
        graph = _Graph()
        start = graph.place()
        ends = {graph.add(_parsed(*e), start, backwards): 1 << i for i, e in enumerate(expressions)}

        def closed(places: Iterable[int]) -> frozenset:
            reached, todo = set(places), list(places)
            while todo:
                for on, place in graph.steps[todo.pop()]:
                    if on is None and place not in reached:
                        reached.add(place)
                        todo.append(place)
            return frozenset(reached)

        # Bytes that every step treats alike share a column.
        used = {on for steps in graph.steps for on, _ in steps if on is not None}
        alike: dict[tuple, list[int]] = {}
        for byte in range(256):
            alike.setdefault(tuple(byte in on for on in used), []).append(byte)
        column = np.zeros(256, int)
        for i, members in enumerate(alike.values()):
            column[members] = i

        states = {closed([start]): 0}
        table, masks = [], []
        for state in (queue := list(states)):
            moves: dict[int, set[int]] = {i: {start} if anywhere else set() for i in range(len(alike))}
            for place in state:
                for on, after in graph.steps[place]:
                    if on is not None:
                        for i in {column[b] for b in on}:
                            moves[i].add(after)
            row = []
            for i in range(len(alike)):
                after = closed(moves[i])
                if after not in states:
                    states[after] = len(states)
                    queue.append(after)
                row.append(states[after])
            table.append(row)
            masks.append(sum(ends.get(place, 0) for place in state))
        self._minimise(np.array(table), np.array(masks), column)

    def _minimise(self, table: np.ndarray, masks: np.ndarray, column: np.ndarray) -> None:
        """Join states that no text tells apart: split classes until their members step alike."""
        same, n = np.unique(masks, return_inverse=True)[1], 0
        while n != (n := same.max() + 1):
            same = np.unique(np.column_stack([same, same[table]]), axis=0, return_inverse=True)[1].ravel()
        first = np.unique(same, return_index=True)[1]
        rows = same[table[first]]
        found = masks[first]
        # The start comes first and matching states last, so one comparison tells them.
        order = np.lexsort((np.arange(n) != same[0], found != 0))
        place = np.argsort(order)
        self.start = int(place[same[0]])
        self.steps = [tuple(row) for row in place[rows[order]][:, column].tolist()]
        self.found = found[order].tolist()
        self.matching = self.found.index(next(filter(None, self.found)))
        stuck = (place[rows[order]] == np.arange(n)[:, None]).all(axis=1) & (found[order] == 0)
        self.dead = int(np.flatnonzero(stuck)[0]) if stuck.any() else -1

    def longest(self, data: bytes, start: int) -> int:
        """End of the longest match that starts at ``start``, or -1."""
        state, end = self.start, start if self.start >= self.matching else -1
        for at in range(start, len(data)):
            state = self.steps[state][data[at]]
            if state == self.dead:
                break
            if state >= self.matching:
                end = at + 1
        return end


class Scanner:
    """The automata of a list of rules."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        whole = [(f"({rule.lead})({rule.secret})", rule.any_case) for rule in rules]
        self.starts = Automaton(whole, anywhere=True, backwards=True)
        self.whole = [Automaton([e]) for e in whole]
        self.leads = [Automaton([(rule.lead, rule.any_case)]) if rule.lead else None for rule in rules]

    def find(self, data: bytes) -> list[tuple[int, int, int]]:
        """Start, rule number and end (in bytes) of every secret, in that order."""
        steps, matching, state = self.starts.steps, self.starts.matching, self.starts.start
        places, states = array("q"), array("q")
        at = len(data)
        for byte in reversed(data):
            state = steps[state][byte]
            at -= 1
            if state >= matching:
                places.append(at)
                states.append(state)
        spans, done = [], [0] * len(self.rules)
        for start, state in zip(reversed(places), reversed(states)):
            found = self.starts.found[state]
            for i, rule in enumerate(self.rules):
                if found >> i & 1 and start >= done[i]:
                    done[i] = end = self.whole[i].longest(data, start)
                    secret = self.leads[i].longest(data, start) if self.leads[i] else start
                    if end - secret >= rule.least:
                        spans.append((start, i, end))
        return spans


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """The scanner of this process for ``rules``."""
    return Scanner(rules)


def spans(rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets in the column ``text``: an array of kind, start and end, by start and then in
    the order of ``rules``.  Positions count characters, and ``end`` is not included."""

    @F.arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        search = scanner(rules).find
        for texts in batches:
            rows = []
            for text in texts:
                data = text.as_py() or ""
                data = data.encode("utf-8")
                found = search(data)
                if found and not data.isascii():
                    # Characters before a byte: those bytes that do not continue one.
                    chars = np.append(0, np.cumsum(np.frombuffer(data, "i1") >= -64))
                    found = [(int(chars[start]), i, int(chars[end])) for start, i, end in found]
                rows.append([{"kind": rules[i].kind, "start": start, "end": end} for start, i, end in found])
            yield pa.array(rows, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return find("text")
