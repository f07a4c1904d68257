"""Finding licences in texts by templates of their wording.

A template is a licence's wording with markup for what may differ:

- ``<<beginOptional>> ... <<endOptional>>`` may be left out, and can be nested;
- ``<<var;name="...";original="...";match="...">>`` may be replaced. ``match``
  is ``.+`` for any words, at most ``REPLACED`` of them, or the allowed wordings
  separated by ``|`` (an empty one allows nothing at all).

Each template is compiled into an automaton over words. It accepts a passage
only if all other wording is there exactly, in order and without a gap. Case,
punctuation and line breaks don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klinika.llm.license_texts import NOTICES, TEXTS

REPLACED = 40
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MARK = re.compile(r"(<<.*?>>)", re.S)
_MATCH = re.compile(r'match="(.*?)"', re.S)
_LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


class Template(NamedTuple):
    """``kind`` says what a match is worth, such as a phrase, a notice or a whole text."""

    label: str
    kind: str
    wording: str


LIBRARY = [*(Template(label, "notice", t) for label, t in NOTICES), *(Template(label, "text", t) for label, t in TEXTS)]


def words_of(text: str) -> list[str]:
    """Runs of ASCII letters, digits and other characters beyond ASCII, with A-Z in small letters."""
    return _WORD.findall(text.translate(_LOWER))


class WordAutomaton:
    """Accepts the passages that a template allows."""

    def __init__(self, wording: str) -> None:
        self._steps: list[dict[str | None, set[int]]] = [{}]
        self._skips: list[set[int]] = [set()]
        here, begun, needed = 0, [], []
        for part in _MARK.split(wording):
            if part.startswith("<<beginOptional"):
                begun.append(here)
                here = self._join([here])
            elif part.startswith("<<endOptional"):
                here = self._join([begun.pop(), here])
            elif part.startswith("<<var"):
                match = _MATCH.search(part)
                if match is None or match[1] != ".+" and re.search(r"[\\()\[\]{}*+?^$]", match[1]):
                    raise ValueError(f"only .+ or plain wordings are understood: {part}")
                if match[1] == ".+":
                    ends = [here]
                    for _ in range(REPLACED):
                        ends.append(self._chain(ends[-1], [None]))
                    here = self._join(ends[1:])
                else:
                    here = self._join([self._chain(here, words_of(w)) for w in match[1].split("|")])
            elif part.startswith("<<"):
                raise ValueError(f"unknown markup: {part}")
            else:
                here = self._chain(here, words_of(part))
                needed += [] if begun else words_of(part)
        if begun or not needed:
            raise ValueError("a template needs wording that is not optional, and an end for each optional part")
        self._end = here
        # A text without this word holds no accepted passage.
        self.key = max(needed, key=len)
        self._reach = [self._closure(k) for k in range(len(self._steps))]
        self.first = {w for k in self._reach[0] for w in self._steps[k]}
        if None in self.first:
            raise ValueError("a template can't begin with a part that may be any words")

    def _new(self) -> int:
        self._steps.append({})
        self._skips.append(set())
        return len(self._steps) - 1

    def _chain(self, here: int, words: list[str | None]) -> int:
        for word in words:
            following = self._new()
            self._steps[here].setdefault(word, set()).add(following)
            here = following
        return here

    def _join(self, ends: list[int]) -> int:
        following = self._new()
        for k in ends:
            self._skips[k].add(following)
        return following

    def _closure(self, state: int) -> frozenset[int]:
        found, waiting = {state}, [state]
        while waiting:
            new = self._skips[waiting.pop()] - found
            found |= new
            waiting += new
        return frozenset(found)

    def end(self, words: list[str], start: int) -> int | None:
        """End of the longest accepted passage that begins at a word."""
        now, found = self._reach[0], None
        for k in range(start, len(words)):
            after = {t for s in now for w in (words[k], None) for t in self._steps[s].get(w, ())}
            if not after:
                break
            now = frozenset().union(*[self._reach[t] for t in after])
            if self._end in now:
                found = k + 1
        return found


def _covered(found: list[dict]) -> int:
    """Words inside at least one match."""
    total = reached = 0
    for m in sorted(found, key=lambda m: m["start"]):
        total += max(0, m["end"] - max(m["start"], reached))
        reached = max(reached, m["end"])
    return total


def find_licenses(docs: DataFrame, templates: Iterable[Template] = LIBRARY, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``licenses`` and ``license_words`` to every row.

    ``licenses`` lists every passage that a template accepts: ``label``,
    ``kind``, ``start`` and ``end`` (words from 0, the end not included), by
    start. Where a template accepts several passages from one word on, the
    longest counts. ``license_words`` is the number of words inside passages.
    Null and empty texts have no words. Input columns with the names of new
    ones are replaced.
    """
    automata = [(t.label, t.kind, WordAutomaton(t.wording)) for t in templates]
    match = pa.struct([("label", pa.string()), ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("licenses", pa.list_(match)), ("license_words", pa.int64())])

    def scan(text: str | None) -> dict:
        lowered = (text or "").translate(_LOWER)
        words = _WORD.findall(lowered)
        found = [
            {"label": label, "kind": kind, "start": k, "end": end}
            for label, kind, automaton in automata
            if automaton.key in lowered
            for k, word in enumerate(words)
            if word in automaton.first and (end := automaton.end(words, k))
        ]
        found.sort(key=lambda m: (m["start"], m["end"], m["label"]))
        return {"n_words": len(words), "licenses": found, "license_words": _covered(found)}

    @F.arrow_udf("struct<n_words:bigint,licenses:array<struct<label:string,kind:string,start:bigint,end:bigint>>,license_words:bigint>")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([scan(t.as_py()) for t in batch], kind)

    others = [F.col(f"`{c}`") for c in docs.columns if c not in [f.name for f in kind]]
    return docs.select(*others, scanned.asNondeterministic()(text).alias("_found")).select(*others, "_found.*")
