"""How the tokens of two vocabularies cover the same text.

A text is encoded by a byte-level vocabulary (A) and a piece vocabulary (B).
Both read the text behind one space. Tokens are byte ranges, and a token
overlaps the other side's token that covers its first byte, or that begins
inside it. So two as-of joins, one from each side, find all overlaps. Where
tokens of both sides begin together, a group of aligned tokens begins.

No token of either side reaches over the start of a space after other text.
Texts are cut there: each distinct part is encoded once, and long texts are
aligned stretch by stretch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from klinika.llm.byte_pairs import merge_ranks
from klinika.llm.token_counts import SPACE
from klinika.session import scratch_folder

STRETCH = 1 << 19
MOST_BYTES = 100_000_000
#: At most this many pairs of ids are broadcast.
FREQUENT = 300_000
#: How byte-level vocabularies split texts before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PART = re.compile(f"[{SPACE}]*[^{SPACE}]+(?:[{SPACE.replace(' ', '', 1)}][{SPACE}]*[^{SPACE}]+)*(?:[{SPACE}]+$)?|[{SPACE}]+")


class BothVocabularies:
    """Encodes texts by a byte-level vocabulary and a piece vocabulary."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        ranks, self._b = merge_ranks(Tokenizer.from_file(byte_level)), SentencePieceProcessor(model_file=pieces)
        self._a = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        entries = {k: t for t, k in ranks.items()}
        self._bytes = [entries.get(k, b"") for k in range(max(entries) + 1)], [self._piece(k) for k in range(self._b.vocab_size())]
        self.lengths = [np.array(list(map(len, known))) for known in self._bytes]
        names = np.arange(max(map(len, self.lengths))).astype(str).astype(object)
        self.names = np.stack([names + mark for mark in ",|;"])
        self._known: dict[str, tuple[bytes, bytes]] = {}
        self._lost: set[str] = set()
        self._held = 0

    def _piece(self, k: int) -> bytes:
        name = self._b.id_to_piece(k)
        return bytes([int(name[3:-1], 16)]) if self._b.is_byte(k) else name.replace("▁", " ").encode()

    def _learn(self, parts: list[str]) -> None:
        """Encode parts in one text, or one by one if that doesn't give its bytes back."""
        text = "".join(parts)
        found = self._a.encode_ordinary(text), self._b.encode(text[1:])
        same = all(b"".join(map(known.__getitem__, ids)) == text.encode() for known, ids in zip(self._bytes, found))
        if not same and len(parts) > 1:
            for part in parts:
                self._learn([part])
            return
        ends = np.cumsum([len(p.encode()) for p in parts])
        cut = []
        for lengths, ids in zip(self.lengths, found):
            at = 4 * np.searchsorted(np.cumsum(lengths[ids]), ends, "right")
            data = np.array(ids, "<u4").tobytes()
            cut.append([data[i:j] for i, j in zip([0, *at.tolist()], at.tolist())])
        self._known.update(zip(parts, zip(*cut)))
        if not same:
            self._lost.update(parts)
        self._held += 300 * len(parts) + 2 * len(text) + 4 * sum(map(len, found))

    def stretches(self, text: str | None) -> list[tuple[bytes, bytes]]:
        """Ids of both sides (32-bit) for each stretch of a text; none if a side doesn't give the text's bytes."""
        if self._held > MOST_BYTES:
            self._known.clear()
            self._lost.clear()
            self._held = 0
        parts = _PART.findall(" " + text) if text else []
        if new := set(parts).difference(self._known):
            # Space at the end of a part, or a piece vocabulary's own sign for it, would run into the next part.
            alone = [p for p in new if p[-1] in SPACE or "▁" in p]
            for part in alone:
                self._learn([part])
            if together := list(new.difference(alone)):
                self._learn(together)
        if not parts or self._lost and not self._lost.isdisjoint(parts):
            return []
        a, b = zip(*map(self._known.__getitem__, parts))
        step = max(1, STRETCH * len(parts) // (len(text) + 1))
        return [(b"".join(a[k : k + step]), b"".join(b[k : k + step])) for k in range(0, len(parts), step)]


@lru_cache(maxsize=1)
def both_vocabularies(byte_level: str, pieces: str) -> BothVocabularies:
    """One encoder per worker process, which keeps the parts it has learned."""
    return BothVocabularies(byte_level, pieces)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions of all overlapping tokens of two sides, and which tokens of each side begin a group.

    Both tables have ``doc`` and a ``start`` that rises through the table. In
    every document, both sides cover the same bytes without gaps.
    """
    a, b = (t.assign(at=np.arange(len(t)), begins=t["start"]) for t in (a, b))
    from_a = pd.merge_asof(a, b, on="start", by="doc", suffixes=("", "_other"))
    from_b = pd.merge_asof(b, a, on="start", by="doc", suffixes=("", "_other"))
    a_first, b_first = ((t["begins"] == t["begins_other"]).to_numpy() for t in (from_a, from_b))
    # Tokens that begin together are found from both sides.
    inside = from_b[~b_first]
    left = np.concatenate([from_a["at"], inside["at_other"]])
    return left, np.concatenate([from_a["at_other"], inside["at"]]), a_first, b_first


def _align(both: BothVocabularies, sides: list[tuple[bytes, bytes]]) -> Iterator[dict]:
    """Counts, groups and linked id pairs of each stretch."""
    tables, ids = [], []
    for side in (0, 1):
        own = [np.frombuffer(s[side], "<u4") for s in sides]
        ids.append(np.concatenate(own).astype(np.int64))
        ends = np.cumsum(both.lengths[side][ids[side]])
        tables.append(pd.DataFrame({"doc": np.repeat(np.arange(len(own)), list(map(len, own))), "start": ends - both.lengths[side][ids[side]]}))
    a, b, a_first, b_first = overlaps(*tables)
    rows = [t["doc"].to_numpy() for t in tables]

    # All tokens by group, side A first; each is followed by the sign that the next one calls for.
    group = np.concatenate([np.cumsum(a_first), np.cumsum(b_first)])
    order = np.argsort(group, kind="stable")
    side = (order >= len(ids[0])).astype(np.int8)
    last = np.append((side[1:] != side[:-1]) | (np.diff(group[order]) > 0), True)
    text = both.names[last * (1 + side), np.concatenate(ids)[order]]

    width = len(both.lengths[1])
    codes, times = np.unique(rows[0][a] * (len(both.lengths[0]) * width) + ids[0][a] * width + ids[1][b], return_counts=True)
    numbers = np.arange(len(sides) + 1)
    a_at, b_at, link_at = (np.searchsorted(r, numbers) for r in (*rows, np.sort(rows[0][a])))
    code_at = np.searchsorted(codes, numbers * len(both.lengths[0]) * width)
    groups = np.append(0, np.cumsum(a_first))[a_at]
    for k in range(len(sides)):
        yield {
            "n_a": a_at[k + 1] - a_at[k],
            "n_b": b_at[k + 1] - b_at[k],
            "n_groups": groups[k + 1] - groups[k],
            "n_links": link_at[k + 1] - link_at[k],
            "groups": "".join(text[a_at[k] + b_at[k] : a_at[k + 1] + b_at[k + 1]]),
            "pairs": codes[code_at[k] : code_at[k + 1]] - k * len(both.lengths[0]) * width,
            "times": times[code_at[k] : code_at[k + 1]],
        }


def _whole(parts: list[dict]) -> dict:
    """One row from the stretches of a text."""
    if len(parts) == 1:
        return parts[0] | {"groups": parts[0]["groups"][:-1]}
    out = {k: sum(p[k] for p in parts) for k in ("n_a", "n_b", "n_groups", "n_links")}
    codes, at = np.unique(np.concatenate([np.empty(0, np.int64), *(p["pairs"] for p in parts)]), return_inverse=True)
    times = np.bincount(at, np.concatenate([np.empty(0), *(p["times"] for p in parts)]), len(codes)).astype(np.int64)
    return out | {"groups": "".join(p["groups"] for p in parts)[:-1], "pairs": codes, "times": times}


def _rows(both: BothVocabularies, texts: Iterator[str | None]) -> Iterator[list[dict]]:
    """One row per text, in lists of a bounded size. Long texts are aligned stretch by stretch, others together."""
    waiting, size = [], 0

    def rows() -> list[dict]:
        short = _align(both, [own[0] for own in waiting if len(own) == 1]) if any(len(own) == 1 for own in waiting) else iter(())
        return [_whole([next(short)] if len(own) == 1 else [part for s in own for part in _align(both, [s])]) for own in waiting]

    for text in texts:
        waiting.append(both.stretches(text))
        size += sum(len(a) for a, _ in waiting[-1])
        if size > STRETCH:
            yield rows()
            waiting, size = [], 0
    if waiting:
        yield rows()


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, text: str = "text") -> DataFrame:
    """Add the alignment of two vocabularies to every row.

    ``byte_level`` is the path of a byte-level ``.json`` vocabulary (A) and
    ``pieces`` that of a ``.model`` vocabulary (B); every executor must be able
    to open them. New columns, which replace input columns of these names:

    - ``n_a``, ``n_b``: tokens; ``n_groups``: groups; ``n_links``: overlaps
    - ``groups``: the groups in order, as ``a1,a2|b1;a3|b2,b3``
    - ``pairs``, ``times``: distinct overlapping ids, each pair as one number
      (A's id times B's vocabulary size, plus B's id), and how often they overlap

    Special tokens written out in a text are plain text. Null and empty texts,
    and those that a vocabulary can't give back byte by byte, have no tokens.
    """
    counts = {c: pa.int64() for c in ("n_a", "n_b", "n_groups", "n_links")}
    kind = pa.struct({**counts, "groups": pa.string(), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int64())})
    new = [f.name for f in kind]
    others = [f for f in docs.schema if f.name not in new]
    added = T.StructType.fromDDL(f"{','.join(f'{c} bigint' for c in counts)}, groups string, pairs array<bigint>, times array<bigint>")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = both_vocabularies(byte_level, pieces)
        for batch in batches:
            at = 0
            # The result is several times as large as the texts, so it leaves in small batches.
            for rows in _rows(both, (t.as_py() for t in batch.column(len(others)))):
                own = batch.slice(at, len(rows))
                at += len(rows)
                yield pa.RecordBatch.from_arrays([*own.columns[:-1], *pa.array(rows, kind).flatten()], [*own.schema.names[:-1], *new])

    rows = docs.select(*[F.col(f"`{f.name}`") for f in others], F.col(text).alias("_aligned"))
    return rows.mapInArrow(aligned, T.StructType([*others, *added]))


def add_support(aligned: DataFrame, pieces: str, frequent: int = FREQUENT) -> DataFrame:
    """Say how common each document's overlaps are in all documents.

    Takes rows with ``pairs`` and ``times`` as :func:`align_tokens` gives them,
    and replaces these columns by ``n_best`` (overlaps with the B id, or one of
    several, that shares most documents with their A id) and ``count_sum`` (over
    all overlaps, the number of documents with that pair of ids). Each row
    counts as a document.

    Pairs that make up at least one in ``frequent`` of all entries are
    broadcast; there can't be more of them than that. The others are joined,
    and none of those is frequent enough to be a hot key.
    """
    spark = aligned.sparkSession
    folder = scratch_folder(spark, "alignment")
    aligned.drop("n_best", "count_sum", "_row").withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    stored = spark.read.parquet(f"{folder}/texts")

    width = SentencePieceProcessor(model_file=pieces).vocab_size()
    counted = stored.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    of_a = Window.partitionBy(F.floor(F.col("pair") / width))
    counted.withColumn("best", F.col("docs") == F.max("docs").over(of_a)).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    total = pairs.agg(F.sum("docs")).first()[0] or 0
    is_frequent = F.col("docs") >= F.lit(max(1, -(-total // frequent)))
    table = pairs.where(is_frequent).orderBy("pair").toArrow()
    known = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "docs", "best")))

    kind = pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64()), ("rest", pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())])))])

    @F.arrow_udf("struct<n_best:bigint,count_sum:bigint,rest:array<struct<pair:bigint,times:bigint>>>")
    def looked_up(own: pa.Array, times: pa.Array) -> pa.Array:
        pair, docs, best = known.value
        codes, often = own.flatten().to_numpy(), times.flatten().to_numpy()
        at = np.minimum(np.searchsorted(pair, codes), max(0, len(pair) - 1))
        hit = pair[at] == codes if len(pair) else np.zeros(len(codes), bool)
        at = at[hit]
        row = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
        sums = [np.zeros(len(own), np.int64) for _ in range(2)]
        np.add.at(sums[0], row[hit], often[hit] * best[at])
        np.add.at(sums[1], row[hit], often[hit] * docs[at])
        ends = np.searchsorted(row[~hit], np.arange(len(own) + 1)).astype(np.int32)
        rest = pa.StructArray.from_arrays([pa.array(codes[~hit]), pa.array(often[~hit])], ["pair", "times"])
        return pa.StructArray.from_arrays([pa.array(sums[0]), pa.array(sums[1]), pa.ListArray.from_arrays(ends, rest)], fields=list(kind))

    found = stored.withColumn("_found", looked_up("pairs", "times")).drop("pairs", "times")
    rare = (
        found.select("_row", F.explode("_found.rest").alias("own"))
        .select("_row", "own.*")
        .join(pairs.where(~is_frequent), "pair")
        .groupBy("_row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("times") * F.col("docs")).alias("_sum"))
    )
    return (
        found.withColumns({"n_best": F.col("_found.n_best"), "count_sum": F.col("_found.count_sum")})
        .drop("_found")
        .join(rare, "_row", "left")
        .withColumns({"n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0))})
        .drop("_row", "_best", "_sum")
    )
