"""Exact token counts of whole texts, without building the tokens.

A byte-level BPE vocabulary is compiled into a deterministic transducer. Its
state after a prefix of a word holds what later bytes can still change: the
last token at each position where a longer token could begin, and how many
tokens lie between. A transition reads one byte and says by how many tokens
the count changes; it may be zero or negative when tokens grow together.
States and transitions are made when first needed, and there are finitely
many, since no token is longer than the vocabulary's longest.

White space after a non-space always begins a new piece, whatever stood
before. So all runs of the transducer meet there, and a chunk of text maps
entry states to exit states and counts through three values: the part before
the first such point, the tokens up to the last one, and the part after it.
These maps compose associatively, and a long text's count is their product,
taken pairwise as in a prefix scan.

A worker process keeps the transducer and the counts of the words it has met
for its later tasks, as most of the work is done when a word is new.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from klinika.llm.byte_pairs import byte_alphabet
from klinika.llm.words import PerWord

# Characters with Unicode's White_Space property, which the vocabularies' split patterns call \s.
SPACE = "\t-\r \x85\xa0  -     　"
_PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Latin letters after at most one space, then marks: byte-level split patterns cut it in front of the marks alone.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ɏ]{1,50})([!-&(-/:-@\[-`{-~]{0,50})")
_VISIBLE = {byte: char for char, byte in byte_alphabet().items()}
CHUNK = 1 << 16
MOST_STATES = 300_000


class CountTransducer:
    """Counts the tokens that a byte-level BPE gives for a piece of text."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        split = tokenizer.pre_tokenizer
        self._split = split.pre_tokenize_str
        self._cuts_marks = isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
        self._encode = tokenizer.model.tokenize
        self._tokens = set(tokenizer.get_vocab(with_added_tokens=False))
        self._open = {t[:k] for t in self._tokens for k in range(1, len(t))}
        self._stays = PerWord(self._stays_apart)
        self._plain = PerWord(lambda part: self._run(part.encode().decode("latin-1").translate(_VISIBLE)), 1_000_000)
        self._reset()

    def _reset(self) -> None:
        start = ("", ((None, 0),))
        self._states, self._ids, self._steps = [start], {start: 0}, [{}]

    def _stays_apart(self, pair: tuple) -> bool:
        """Whether BPE leaves two neighbouring tokens as they are."""
        return [t.value for t in self._encode("".join(pair))] == list(pair)

    def _step(self, state: int, byte: str) -> tuple[int, int]:
        tail, lasts = self._states[state]
        tail += byte
        for k in range(len(tail)):
            token = tail[k:]
            if token in self._tokens:
                before, tokens = lasts[len(token) - 1]
                if self._stays[(token,) if before is None else (before, token)]:
                    break
        else:
            raise ValueError(f"no token for {byte!r}")
        change = tokens + 1
        while tail and tail not in self._open:
            tail = tail[1:]
        after = (tail, ((token, 0), *((t, n - change) for t, n in lasts[: len(tail)])))
        if after not in self._ids:
            self._ids[after] = len(self._states)
            self._states.append(after)
            self._steps.append({})
        found = self._steps[state][byte] = self._ids[after], change
        return found

    def _run(self, word: str) -> int:
        state, total, steps = 0, 0, self._steps
        for byte in word:
            state, change = steps[state].get(byte) or self._step(state, byte)
            total += change
        return total

    def __call__(self, piece: str) -> int:
        if len(self._states) > MOST_STATES:
            self._reset()
        self._stays.trim()
        self._plain.trim()
        if self._cuts_marks and (plain := _PLAIN.fullmatch(piece)):
            letters, marks = plain.groups()
            return self._plain[letters] + (self._plain[marks] if marks else 0)
        return sum(self._run(word) for word, _ in self._split(piece))


#: The map of a chunk: text before the first meeting point, tokens from there to the last one, text after it.
#: Without a meeting point inside, everything is in the first part and the others are None.
ChunkMap = tuple[str, int | None, str | None]


class TextCounter:
    """Token counts of texts, by way of chunk maps."""

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        if tokenizer.normalizer is not None:
            raise ValueError("a vocabulary with a normalizer can't be counted piece by piece")
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self._pieces = PerWord(CountTransducer(tokenizer))

    def _sum(self, pieces: list[str]) -> int:
        return sum(map(self._pieces.__getitem__, pieces))

    def chunk_map(self, chunk: str) -> ChunkMap:
        pieces = _PIECES.findall(chunk)
        return (pieces[0], self._sum(pieces[1:-1]), pieces[-1]) if len(pieces) > 1 else (chunk, None, None)

    def compose(self, x: ChunkMap, y: ChunkMap) -> ChunkMap:
        if x[1] is None:
            return (x[0] + y[0], y[1], y[2])
        if y[1] is None:
            return (x[0], x[1], x[2] + y[0])
        return (x[0], x[1] + self._sum(_PIECES.findall(x[2] + y[0])) + y[1], y[2])

    def _stretch(self, text: str) -> int:
        maps = [self.chunk_map(text[k : k + CHUNK]) for k in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self.compose(*maps[k : k + 2]) if k + 1 < len(maps) else maps[k] for k in range(0, len(maps), 2)]
        return sum((n or 0) + self._sum(_PIECES.findall(a)) + self._sum(_PIECES.findall(b or "")) for a, n, b in maps)

    def __call__(self, text: str | None) -> int:
        """Special tokens written out in a text count as one token each, as the library has it."""
        self._pieces.trim()
        parts = self._special.split(text or "")
        return len(parts) - 1 + sum(map(self._stretch, parts))


@lru_cache(maxsize=1)
def text_counter(path: str) -> TextCounter:
    """One counter per worker process, which keeps what it has learned."""
    return TextCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", limit: int = 512) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    ``vocabulary`` is the path of a tokenizer file that every executor can
    open. Null and empty texts have no bytes and no tokens. Input columns
    with the names of the new ones are replaced.
    """

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = text_counter(vocabulary)
        for batch in batches:
            yield pa.array(map(count, batch.to_pylist()), pa.int64())

    return docs.withColumns(
        {"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": counted.asNondeterministic()(text)}
    ).withColumn("over_limit", F.col("n_tokens") > limit)
