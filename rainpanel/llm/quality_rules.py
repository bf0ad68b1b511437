"""Quality rules over documents: measure once, store failure bits, decide by policy.

Every rule is evaluated once per document.  The *ledger* keeps the measurements and one
``long`` whose bit ``i`` says that rule ``i`` failed.  A policy is a named, versioned mask of
the rules that reject a document, so trying another policy, or asking what each rule costs,
reads the ledger and never the texts.

Words are runs of anything but ASCII white space.  A null or empty text has no words and no
symbols; it fails ``few_words``.  Repeated rows are judged each on its own, and columns of the
input other than ``text`` are never read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^ \t-\r]+"
WINDOW = 5

#: Name of each rule and when it fails, in bit order.  Append new rules, so that bits in stored
#: ledgers keep their meaning.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 10,
    "repeated_windows": lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
    "many_symbols": lambda: 100 * F.col("n_symbols") > 25 * F.col("n_words"),
    "repeated_lines": lambda: 100 * F.col("n_dup_lines") > 40 * F.col("n_lines"),
    "many_exclamations": lambda: 100 * F.col("n_exclamations") > 25 * F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 20 * F.col("n_words"),
}


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document, under a name and version."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


LENGTH_AND_REPETITION = Policy("length_and_repetition", 1, ("few_words", "repeated_windows"))
STANDARD = Policy("standard", 1, tuple(RULES))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _covered(starts: Column) -> Column:
    """Words covered by windows that start at the ascending positions ``starts``."""
    steps = F.zip_with(F.slice(starts, 2, F.size(starts)), starts,
                       lambda after, before: F.when(after.isNull(), 0)
                       .otherwise(F.least(after - before, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(WINDOW), lambda total, step: total + step)


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five words that occur at least twice in ``words``."""

    def among(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = _let(ordered, lambda rows: F.filter(
            rows, lambda row, i: F.coalesce(F.get(rows, i - 1)["h"] == row["h"], F.lit(False))
            | F.coalesce(F.get(rows, i + 1)["h"] == row["h"], F.lit(False))))
        return _let(F.sort_array(F.transform(repeats, lambda row: row["i"])), _covered)

    hashed = F.transform(words, lambda word: F.xxhash64(word))
    windows = _let(hashed, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(
        _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0))
             .otherwise(among(w))))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements that the rules use, as long columns."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    measured = _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))
    counted = _let(lines, lambda kept: F.struct(
        F.size(kept).cast("long").alias("n_lines"),
        (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines")))
    only = lambda chars: F.length(F.regexp_replace(text, f"[^{chars}]+", "")).cast("long")
    own = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
           "n_exclamations"]
    return (
        docs.drop(*own, "_words", "_lines")
        .withColumns({"_words": measured, "_lines": counted, "n_symbols": only("#*$%&|<>"),
                      "n_exclamations": only("!")})
        .select("*", "_words.*", "_lines.*").drop("_words", "_lines")
    )


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with every measurement and ``failures``, the bits of the rules that failed."""
    bits = [F.when(failed(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, failed in enumerate(RULES.values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measure(docs).withColumn("failures", mask)


def rejected_by(policy: Policy) -> Column:
    """Whether a ledger row fails any rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) != 0


def keep(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The documents that ``policy`` accepts, with their own columns only."""
    columns = docs.columns
    judged = ledger(docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), "text"))
    return judged.filter(~rejected_by(policy)).select("_row.*")


def ablation(rows: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """What each rule of ``policy`` does: documents that fail it, and those only it rejects.

    The ledger is first counted per distinct mask (at most 2 to the number of rules), so only
    those counts are shuffled.
    """
    masks = rows.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("mask")).count()
    rules = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
        for r in policy.rules])).alias("r")
    return (
        masks.select("mask", "count", rules)
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(F.sum(F.when(F.col("mask").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))
                   .otherwise(0)).alias("n_failed"),
             F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("count")).otherwise(0))
             .alias("n_only_this_rule"))
    )
