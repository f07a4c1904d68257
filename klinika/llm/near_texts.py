"""Near-duplicate texts by b-bit MinHash, confirmed on their full word shingles.

A text's set is its distinct shingles of five words (lower-case A-Z, words
parted by ASCII white space); a shorter text is one shingle, a text without
words has none. Two texts are linked if the shingles they share are at least
``threshold`` of those that either has.

1. Every distinct text gets minima of 200 hash functions. Each band of five
   minima is a key under which the text is filed: two texts at the threshold
   share a key with probability 0.99998, more similar ones still more surely.
2. Only the low four bits of the minima are kept beyond that, packed into
   long integers. Their agreement, counted by bit operations and corrected
   for chance collisions, estimates the similarity of texts that share a key;
   pairs more than four standard errors below the threshold are dropped.
3. The others are compared on their full sets.

Groups of copies stay linear. Equal texts count as one. Under each key, texts
are first compared with the key's most central text only. Where that leaves a
key's texts in several components, those outside the largest one meet all texts
of other components, except pairs that can't be linked: too many of their
shingles occur in no other text, or their odd sketches differ in too many bits.
An odd sketch tells for each of 2048 residues whether an odd number of shingles
has it, so two sets differ in at least as many shingles as their sketches in
bits. So every two texts that share a key are connected, compared or known to
differ.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klinika.llm.words import PerWord
from klinika.operators.components import link_components
from klinika.session import ensure_checkpoint_dir

WORDS = 5
BANDS, ROWS = 40, 5
HASHES = BANDS * ROWS
BITS = 4
PER_LONG = 64 // BITS
LONGS = -(-HASHES // PER_LONG)
# Shingles hashed at a time, so that the arrays stay in a core's cache.
BLOCK = 1 << 15
SLACK = 0.13
ODD_BITS = 2048

SKETCH = "struct<n_shingles:bigint,bands:array<bigint>,signature:array<bigint>>"

_draw = np.random.default_rng(20240501)
_FACTORS = _draw.integers(1, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _draw.integers(0, 2**32, HASHES, dtype=np.uint32)
_PLACES = _draw.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
_ROW_FACTORS = _draw.integers(1, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)
_BAND_SALTS = _draw.integers(1, 2**63, BANDS, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_hashes(codes: np.ndarray) -> np.ndarray:
    """Distinct 64-bit hashes of the five-word shingles of a text given as word hashes."""
    n = len(codes)
    if n == 0:
        return codes
    width = min(n, WORDS)
    total = np.zeros(n - width + 1, np.uint64)
    for k in range(width):
        total += codes[k : n - width + 1 + k] * _PLACES[k]
    return np.unique(_mix(total + np.uint64(width)))


def _shingle_set(text: bytes | None, hashes: PerWord) -> np.ndarray:
    words = text.lower().split() if text else []
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    hashes.trim()
    return shingle_hashes(codes)


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of minima per non-empty set."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    out = np.empty((len(sets), HASHES), np.uint32)
    for i in range(HASHES):
        out[:, i] = np.minimum.reduceat(flat * _FACTORS[i] + _SHIFTS[i], starts)
    return out


def _keys(minima: np.ndarray) -> np.ndarray:
    bands = minima.reshape(-1, BANDS, ROWS).astype(np.uint64)
    return _mix((_mix(bands + np.uint64(1)) * _ROW_FACTORS).sum(axis=2, dtype=np.uint64) ^ _BAND_SALTS)


def _packed(minima: np.ndarray) -> np.ndarray:
    low = np.zeros((len(minima), LONGS * PER_LONG), np.uint64)
    low[:, :HASHES] = minima & np.uint32((1 << BITS) - 1)
    places = np.arange(PER_LONG, dtype=np.uint64) * np.uint64(BITS)
    return (low.reshape(-1, LONGS, PER_LONG) << places).sum(axis=2, dtype=np.uint64)


def _lists(values: np.ndarray, sizes: list[int]) -> pa.ListArray:
    flat = pa.array(values.reshape(-1).view(np.int64) if len(values) else np.zeros(0, np.int64))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), flat)


def _sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes = PerWord(xxhash.xxh3_64_intdigest)
    for batch in batches:
        counts, minima, sets, held = [], [], [], 0
        for text in batch.cast(pa.binary()).to_pylist():
            own = _shingle_set(text, hashes)
            counts.append(len(own))
            if len(own):
                sets.append(own)
                held += len(own)
            if held > BLOCK:
                minima.append(_minima(sets))
                sets, held = [], 0
        if sets:
            minima.append(_minima(sets))
        rows = np.concatenate(minima) if minima else np.zeros((0, HASHES), np.uint32)
        full = [int(n > 0) for n in counts]
        yield pa.StructArray.from_arrays(
            [
                pa.array(counts, pa.int64()),
                _lists(_keys(rows), [BANDS * x for x in full]),
                _lists(_packed(rows), [LONGS * x for x in full]),
            ],
            ["n_shingles", "bands", "signature"],
        )


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity estimated from two packed signatures, corrected for bits that agree by chance."""
    agree = F.lit(HASHES)
    for k in range(LONGS):
        x = a[k].bitwiseXOR(b[k])
        for step in (1, 2):
            x = x.bitwiseOR(F.shiftrightunsigned(x, step))
        agree = agree - F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    chance = 0.5**BITS
    return (agree / F.lit(HASHES) - F.lit(chance)) / F.lit(1 - chance)


def _odd_sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes = PerWord(xxhash.xxh3_64_intdigest)
    for batch in batches:
        odd = np.zeros((len(batch), ODD_BITS), bool)
        for i, text in enumerate(batch.cast(pa.binary()).to_pylist()):
            places = (_shingle_set(text, hashes) % np.uint64(ODD_BITS)).astype(np.int64)
            odd[i] = np.bincount(places, minlength=ODD_BITS) % 2
        yield _lists(np.packbits(odd, axis=1).view(np.uint64), [ODD_BITS // 64] * len(batch))


def least_difference(a: Column, b: Column) -> Column:
    """A number of shingles that only one of two texts has, at the least, from their odd sketches."""
    return functools.reduce(operator.add, (F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(ODD_BITS // 64)))


@functools.lru_cache(maxsize=32)
def _shingles(text: bytes) -> frozenset:
    words = text.lower().split()
    return frozenset(zip(*(words[k:] for k in range(min(WORDS, len(words)))), strict=False))


def _own_shingles(texts: DataFrame) -> DataFrame:
    """``(node, own)``: how many of a text's shingles no other text has."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = PerWord(xxhash.xxh3_64_intdigest)
        for batch in batches:
            for node, text in zip(batch["node"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
                own = _shingle_set(text, hashes)
                yield pa.RecordBatch.from_pydict({"node": np.full(len(own), node), "shingle": own.view(np.int64)})

    holders = texts.select("node", "text").mapInArrow(hashed, "node bigint, shingle bigint").groupBy("shingle")
    counts = holders.agg(F.min("node").alias("node"), F.count("*").alias("n")).where("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    return texts.select("node").join(counts, "node", "left").select("node", F.coalesce("own", F.lit(0)).alias("own"))


def _linked(percent: int):
    @F.arrow_udf("boolean")
    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a.cast(pa.binary()).to_pylist(), b.cast(pa.binary()).to_pylist(), strict=True):
            p, q = _shingles(x), _shingles(y)
            both = len(p & q)
            out.append(100 * both >= percent * (len(p) + len(q) - both) > 0)
        return pa.array(out, pa.bool_())

    return linked.asNondeterministic()


def text_key(text: str) -> Column:
    """What equal texts have in common."""
    return F.md5(F.col(text))


def distinct_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.75) -> DataFrame:
    """One row per distinct text: ``text_key``, ``first_id`` (its smallest id), ``n_shingles`` and ``component``.

    Texts linked directly or through others have the same component. Null texts
    have no row; texts without words have no shingles and a null component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    percent = round(100 * threshold)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), text_key(text).alias("text_key"))
    sketches = rows.where("text IS NOT NULL").select(
        "doc_id", "text_key", F.arrow_udf(_sketch, SKETCH).asNondeterministic()("text").alias("s")
    )
    nodes = (
        sketches.groupBy("text_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("s").alias("s"))
        .select(F.monotonically_increasing_id().alias("node"), "text_key", "first_id", "s.*")
        .checkpoint()
    )

    filed = nodes.select("node", F.explode("bands").alias("key"))
    shared_keys = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    filed = filed.join(shared_keys, "key").checkpoint()
    # Copies are most similar to what they were copied from, so the original shares the most keys with others.
    central = filed.groupBy("node").agg(F.sum("n").alias("met"))
    pivots = filed.join(central, "node").groupBy("key").agg(F.max_by("node", F.struct("met", "node")).alias("a"))

    signatures = nodes.select("node", "signature")

    def likely(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) whose estimate leaves room for a link."""
        return (
            pairs.join(signatures.select(F.col("node").alias("a"), F.col("signature").alias("sa")), "a")
            .join(signatures.select(F.col("node").alias("b"), F.col("signature").alias("sb")), "b")
            .where(estimated_similarity(F.col("sa"), F.col("sb")) >= threshold - SLACK)
        )

    shared = filed.select("node").distinct().join(nodes.select("node", "text_key"), "node")
    texts = rows.select("text_key", "text").join(shared, "text_key").dropDuplicates(["node"]).select("node", "text").checkpoint()

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (
            pairs.select("a", "b")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("tb")), "b")
            .join(texts.select(F.col("node").alias("a"), F.col("text").alias("ta")), "a")
            .where(_linked(percent)("ta", "tb"))
            .select("a", "b")
        )

    # Each text with the central text that it shares the most keys with.
    meetings = filed.join(pivots, "key").where("node <> a").groupBy("a", F.col("node").alias("b")).agg(F.count("*").alias("keys"))
    best = likely(meetings.groupBy("b").agg(F.max_by("a", F.struct("keys", "a")).alias("a")))
    links = confirmed(best).checkpoint()
    found = link_components(links)

    # Keys whose texts are still in several components; main is the largest.
    named = filed.select("key", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    shares = named.groupBy("key", "component").agg(F.count("*").alias("n"))
    parted = shares.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
    mixed = named.join(parted.where("parts > 1").select("key", "main"), "key").checkpoint()
    if not mixed.isEmpty():
        parted_texts = texts.join(mixed.select("node").distinct(), "node")
        odd = parted_texts.select("node", F.arrow_udf(_odd_sketch, "array<bigint>")("text").alias("odd"))
        own = _own_shingles(parted_texts).join(nodes.select("node", "n_shingles"), "node").join(odd, "node")
        keys = mixed.groupBy("node").agg(F.sort_array(F.collect_list("key")).alias("keys"))
        facts = own.withColumn("common", F.col("n_shingles") - F.col("own")).join(signatures, "node").join(keys, "node")
        sized = mixed.join(facts, "node").checkpoint()
        side = [
            ["node", "component", "n_shingles", "common", "signature", "keys", "odd"],
            ["a", "ca", "na", "ma", "sa", "ka", "oa"],
            ["b", "cb", "nb", "mb", "sb", "kb", "ob"],
        ]
        apart = sized.where("component <> main").select("key", "main", *[F.col(c).alias(n) for c, n in zip(side[0], side[1], strict=True)])
        others = sized.select(F.col("key").alias("k"), *[F.col(c).alias(n) for c, n in zip(side[0], side[2], strict=True)])
        # The two can share no more than what each has in common with any text.
        possible = F.expr(f"key = k AND ca <> cb AND 100 * least(ma, mb) >= {percent} * (na + nb - least(ma, mb))")
        close = estimated_similarity(F.col("sa"), F.col("sb")) >= threshold - SLACK
        alike = (100 + percent) * least_difference(F.col("oa"), F.col("ob")) <= (100 - percent) * (F.col("na") + F.col("nb"))
        # Similar texts share many keys: they meet under the smallest only, and once.
        once = F.expr("(cb = main OR a < b) AND array_intersect(ka, kb)[0] = key")
        more = confirmed(apart.join(others, possible & close & alike & once)).checkpoint()
        if not more.isEmpty():
            found = link_components(links.unionByName(more))

    name = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
    return nodes.select("node", "text_key", "first_id", "n_shingles").join(found, "node", "left").withColumn("component", name).drop("node")


def near_text_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.75) -> DataFrame:
    """Group texts that are linked, directly or through others.

    Returns one row per input row with ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in its group) and ``kept`` (whether it
    is that document). Null texts and those without words stand alone. Equal
    rows get the same answer. A null id names a group only if it has no other.
    """
    texts = distinct_texts(docs, doc_id, text, threshold)
    smallest = texts.groupBy("component").agg(F.min("first_id").alias("smallest"))
    answers = texts.join(smallest, "component").select("text_key", "n_shingles", "smallest")
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("text_key")).join(answers, "text_key", "left")
    component_id = F.when(F.col("n_shingles").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return rows.select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"),
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.75) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near duplicates: that with the smallest id.

    Documents without words are all kept. Of repeated rows with that id and
    text, one stays.
    """
    texts = distinct_texts(docs, doc_id, text, threshold).where("component IS NOT NULL")
    named = F.coalesce(F.col("first_id").cast("string"), F.lit(""))
    first = texts.groupBy("component").agg(F.min_by(F.struct("text_key", named.alias("id_key")), F.struct(F.isnull("first_id"), "first_id", "text_key")).alias("k"))
    rows = docs.select(
        F.struct("*").alias("row"), text_key(text).alias("text_key"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("id_key")
    )
    chosen = rows.join(first.select("k.*"), ["text_key", "id_key"]).dropDuplicates(["text_key", "id_key"])
    wordless = docs.where(~F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return chosen.select("row.*").unionByName(wordless)
