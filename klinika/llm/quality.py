"""Quality rules on texts, applied as a short-circuit cascade.

A rule is a condition that a bad text meets. A document is rejected by the
first rule it meets, and later rules are not computed for it. So the order
matters for speed, not for the verdict: on a sample, every rule's rejections
and running time are measured, and rules run in order of rejections per
second. Rules that only compare measures known already cost next to nothing
and come early; those that search the text again are left to what remains.
All rules are column expressions.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5
SAMPLE = 10_000


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _count(text: str, pattern: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(pattern)), F.lit(0)).cast("long")


def n_words(text: str) -> Column:
    return _count(text, WORD)


def word_chars(text: str) -> Column:
    """Characters that are in words, that is, not ASCII white space."""
    return F.coalesce(F.length(F.translate(text, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def n_symbols(text: str) -> Column:
    return _count(text, r"[#*$%&|<>]")


def n_dup_lines(text: str) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.trim(x, F.lit(" \t\x0b\x0c\r")) != "")
    return _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def n_repeat_words(text: str) -> Column:
    """Words inside a window of five words that the text holds at least twice, its first place included."""

    def windows(words: Column) -> Column:
        starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def repeated(ordered: Column) -> Column:
        """Start positions, in order, of windows whose neighbour in hash order is equal."""
        same = F.filter(
            ordered,
            lambda x, i: F.coalesce(F.get(ordered, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(ordered, i + 1)["h"] == x["h"], F.lit(False)),
        )
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, i: F.coalesce(F.least(F.lit(WINDOW), x - F.get(starts, i - 1)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            _with(_with(ordered, repeated), covered)
        )

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    return _with(_with(words, windows), count).cast("long")


MEASURES = {
    "n_words": n_words,
    "word_chars": word_chars,
    "n_symbols": n_symbols,
    "n_dup_lines": n_dup_lines,
    "n_repeat_words": n_repeat_words,
}


def base_rules(m: dict[str, Column]) -> dict[str, Column]:
    """Too short, or a fifth of the words in repeated passages."""
    return {"short": m["n_words"] < 10, "repetitive": 100 * m["n_repeat_words"] > 20 * m["n_words"]}


def style_rules(m: dict[str, Column], text: str = "text") -> dict[str, Column]:
    """Rules on the form of a text; the first three read measures, the others the text.

    Symbols in a tenth of the words, lines repeated, words of unusual length,
    mostly capitals, mostly words without a letter, nearly all lines list items,
    and three or more lines, a third of all, broken off by an ellipsis.
    """
    breaks = _count(text, "\n") + 1
    lines = _count(text, r"[^\x20\x09-\x0D][^\n]*")
    listed = _count(text, r"(?md)^[ \t]*[-*•‣◦●▪][ \t]")
    broken = _count(text, r"(?:\.\.\.|…)[ \t\r]*(?:\n|\z)")
    letterless = _count(text, r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]++(?![^\x20\x09-\x0D])")
    return {
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "lines": 10 * m["n_dup_lines"] > 3 * breaks,
        "word_length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 12 * m["n_words"]),
        "capitals": 2 * _count(text, r"\p{Lu}") > m["word_chars"],
        "letterless": 2 * letterless > m["n_words"],
        "list": (listed >= 3) & (10 * listed > 9 * lines),
        "broken_off": (broken >= 3) & (3 * broken > lines),
    }


def measured_order(docs: DataFrame, rules: dict[str, Column], known: dict[str, Column] | None = None, sample: int = SAMPLE) -> list[str]:
    """Names of the rules by rejections per second, measured on about ``sample`` rows.

    ``known`` are columns that the rules read and that are computed in any case,
    so their cost doesn't count.
    """
    share = min(1.0, sample / max(1, docs.count()))
    few = docs.sample(share, seed=7).withColumns(known or {}).persist()

    def timed(rows: DataFrame) -> tuple[int, float]:
        began = time.monotonic()
        return rows.count(), time.monotonic() - began

    few.count()
    idle = min(timed(few.where(F.rand() < 2))[1] for _ in range(2))
    worth = {}
    for name, rule in rules.items():
        rejected, spent = timed(few.where(rule))
        # One rejection more for each, so that of rules that reject nothing the cheapest comes first.
        worth[name] = (rejected + 1) / max(spent - idle, 0.001)
    few.unpersist()
    return sorted(rules, key=lambda name: -worth[name])


def cascade(docs: DataFrame, rules: dict[str, Column], order: list[str] | None = None) -> DataFrame:
    """Add ``rejected_by``, the first rule in ``order`` that a row meets, or null.

    Without ``order`` it is measured. A rule that gives null doesn't reject.
    An input column of that name is replaced.
    """
    order = measured_order(docs, rules) if order is None else order
    first = F.coalesce(*[F.when(rules[name], F.lit(name)) for name in order], F.lit(None).cast("string"))
    return docs.withColumn("rejected_by", first)
