"""Packing tokenised documents into training sequences of fixed length.

Documents become token ids with a closing id. Those longer than a sequence
are cut into full pieces and a rest; nothing else is cut. Pieces are packed by
the sum-of-squares rule: each goes to the open sequence, or a new one, that
leaves the smallest sum of squared counts of open sequences per remaining
gap. This keeps many different gaps in stock, so a matching one is at hand.

Packing is sequential by nature, so pieces are dealt at random into groups of
bounded size, and each group is packed by itself. A group leaves a few open
sequences, which is a small fraction of the thousands that it fills.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from klinika.llm.byte_pairs import merge_ranks
from klinika.session import ensure_checkpoint_dir

LENGTH = 2048
GROUP = 40_000
MOST_BYTES = 100_000_000
# ASCII and Latin-1 letters, and a sign that may end the word.
_PLAIN = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([.,;:!?]?)")


class WordTokens:
    """Token ids of texts under a vocabulary that drops white space and case.

    No token reaches over white space, or from a letter to a sign after it. So
    each distinct word is encoded once, in small letters and without the sign
    that may end it.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        # A line's end marks the end of a word: the vocabulary never keeps one in a text.
        ranks = merge_ranks(self._tokenizer, end=b"\n")
        self._plain = Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self._ends = np.zeros(max(ranks.values()) + 1, bool)
        self._ends[[k for t, k in ranks.items() if t.endswith(b"\n") and len(t) > 1]] = True
        self._known: dict[bytes, bytes] = {}
        self._held = 0

    def _add(self, words: Iterable[bytes], ids: Iterable[bytes]) -> None:
        for word, own in zip(words, ids):
            self._known[word] = own
            self._held += 150 + len(word) + len(own)

    def _learn_plain(self, words: list[bytes]) -> None:
        """Words of letters alone, in small letters, or single signs."""
        ids = np.array(self._plain.encode_ordinary(b"\n".join([*words, b""]).decode()), "<u4")
        data, ends = ids.tobytes(), (4 * np.flatnonzero(self._ends[ids]) + 4).tolist()
        self._add(words, [data[i:j] for i, j in zip([0, *ends], ends)])

    def _learn(self, words: list[bytes]) -> None:
        found = self._tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        self._add(words, (np.array(e.ids, "<u4").tobytes() for e in found))

    def __call__(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        known = self._known
        for text in texts:
            words = (text or b"").split()
            if new := set(words).difference(known):
                # Only plain words are taken apart: a special token may be written out in others.
                parts = {w: _PLAIN.fullmatch(w) for w in new}
                stems = {w: (m[1].decode().lower().encode(), m[2]) for w, m in parts.items() if m}
                if plain := {p for pair in stems.values() for p in pair if p}.difference(known):
                    self._learn_plain(list(plain))
                if other := [w for w, m in parts.items() if not m]:
                    self._learn(other)
                known[b""] = b""
                self._add(stems, [known[stem] + known[sign] for stem, sign in stems.values()])
            yield b"".join(map(known.__getitem__, words))
            if self._held > MOST_BYTES:
                known.clear()
                self._held = 0


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One encoder per worker process, which keeps the words that it has learned."""
    return WordTokens(path)


def token_pieces(docs: DataFrame, vocabulary: str, text: str = "text", length: int = LENGTH, end: int = 0, ids: bool = False) -> DataFrame:
    """Cut every document into pieces of at most ``length`` tokens.

    One row per piece: the input columns other than the text, ``piece``,
    ``start``, ``length`` and ``ids_crc32`` (checksum of the ids as
    little-endian unsigned 32-bit integers), with ``ids`` also the token ids.
    Every document ends with the token ``end``; a null or empty text is that
    token alone.
    """
    fields = {"piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint"} | ({"ids": "array<int>"} if ids else {})

    @F.arrow_udf(f"array<struct<{','.join(f'{k}:{v}' for k, v in fields.items())}>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = word_tokens(vocabulary)
        close = np.array([end], "<u4").tobytes()
        columns = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "ids": pa.list_(pa.int32())}
        kind = pa.list_(pa.struct([(k, columns[k]) for k in fields]))
        for batch in batches:
            out = []
            for own in encode(batch.cast(pa.binary()).to_pylist()):
                own += close
                parts = [own[k : k + 4 * length] for k in range(0, len(own), 4 * length)]
                out.append(
                    [
                        {"piece": k, "start": k * length, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)}
                        | ({"ids": np.frombuffer(p, "<u4").astype(np.int32)} if ids else {})
                        for k, p in enumerate(parts)
                    ]
                )
            yield pa.array(out, kind)

    others = [c for c in docs.columns if c != text and c not in fields]
    return docs.select(*others, F.explode(cut.asNondeterministic()(text)).alias("_piece")).select(*others, "_piece.*")


def _place(lengths: np.ndarray, order: np.ndarray, length: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Place pieces in the given order; the number of sequences, and each piece's sequence and offset."""
    numbers, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    stock: list[list[int]] = [[] for _ in range(length + 1)]
    counts = np.zeros(length + 1, np.int64)
    opened = 0
    for i in order:
        size = int(lengths[i])
        # Change of the sum of squares, halved, if a sequence with gap size, size + 1, ... takes the piece.
        change = counts[: length - size + 1] - counts[size:] + 1.0
        change[0] -= 0.5
        change[counts[size:] == 0] = np.inf
        gap = size + int(change.argmin())
        if counts[gap] and change[gap - size] <= counts[length - size] + 0.5 * (size < length):
            number = stock[gap].pop()
            counts[gap] -= 1
        else:
            gap, number = length, opened
            opened += 1
        numbers[i], offsets[i] = number, length - gap
        if gap > size:
            stock[gap - size].append(number)
            counts[gap - size] += 1
    return opened, numbers, offsets


def place(lengths: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by the sum-of-squares rule.

    The rule wastes least on pieces in random order. The shortest ones are held
    back: they come last, longest first, and fill what the others left open.
    Which share to hold back depends on the lengths, so three are tried and the
    fewest sequences win. Among equal choices for a piece the smallest gap wins.
    """
    mixed = np.random.default_rng(7).permutation(len(lengths))
    found = []
    for held in (0.1, 0.4, 1.0):
        short = lengths[mixed] <= np.quantile(lengths, held)
        last = mixed[short]
        order = np.concatenate([mixed[~short], last[np.argsort(-lengths[last], kind="stable")]])
        found.append(_place(lengths, order, length))
    return min(found, key=lambda x: x[0])[1:]


def pack(pieces: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` column of 1 to ``length`` tokens.

    Offsets in a sequence are gapless from 0. An empty table gives an empty
    result.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    groups = max(1, -(-pieces.count() // group))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def packed(table: pa.Table) -> pa.Table:
        numbers, offsets = place(table["length"].to_numpy(), length)
        numbers += table["_group"][0].as_py() << 32
        return table.drop_columns("_group").append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offsets))

    schema = f"{', '.join(f'`{n}` {t}' for n, t in pieces.dtypes)}, sequence_id bigint, offset bigint"
    return dealt.groupBy("_group").applyInArrow(packed, schema)
