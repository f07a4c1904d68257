"""Near-duplicate embeddings by NN-descent.

A neighbour graph is refined round by round: whoever shares a neighbour is
compared, and every vector keeps its nearest ones. The first graph comes from
several sortings of the vectors by signs of random projections, in which close
vectors tend to stand near each other; runs of the sorted rows are compared.

Whatever is compared, enough links are kept to connect all that its links
connect, even if a list has no room for them. A list whose last neighbour is
still a link is saturated: there may be more links than it can hold. The vectors
with such lists descend again with new lists, which hold only vectors outside
the group that links connect so far, until no list is saturated. Each time the
groups of these vectors at least halve in number. Links inside a group are
counted by comparing its vectors in blocks of bounded size, which different
tasks do.

Recall is audited: a sample of vectors is compared with all rows in one scan.
While too large a share of an average vector's links leads out of the groups
found, the lists are doubled and all vectors descend again.

Equal vectors count as one, with their number. Vectors are compared only within
a label, and links are confirmed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from klinika.operators.components import link_components
from klinika.session import ensure_checkpoint_dir, shuffle_partitions

NEIGHBOURS = 8
SORTINGS = 6
SIGNS = 48
RUN = 64
GROUP_BLOCK = 1024
AUDITED = 500
RECALL = 0.99
# The descent ends when a round changes less than this share of all list places.
SETTLED = 0.02

_EDGE = "a bigint, b bigint, near double"
_FOUND = f"{_EDGE}, ties boolean"


def _unit(column: pa.Array) -> np.ndarray:
    """Rows of unit length in double precision, shorter ones filled up with zeros."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), sizes.max(initial=1)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _edges(a: np.ndarray, b: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"a": a, "b": b, "near": near})


def _spanning(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of links that connect all rows that the links in ``hit`` connect."""
    ends, left = [], hit.any(axis=1)
    for first in np.nonzero(left)[0].tolist():
        stack = [first] if left[first] else []
        left[first] = False
        while stack:
            row = stack.pop()
            new = np.nonzero(hit[row] & left)[0]
            left[new] = False
            ends += [(row, k) for k in new.tolist()]
            stack += new.tolist()
    a, b = np.array(ends, np.int64).reshape(-1, 2).T
    return a, b


def _nearest(ids: np.ndarray, parts: np.ndarray, near: np.ndarray, most: int, least: float) -> pa.RecordBatch:
    """The ``most`` nearest rows of other groups for each row of a similarity matrix, and links that tie groups together."""
    near[parts[:, None] == parts] = -2.0
    k = min(most, len(ids) - 1)
    best = np.argpartition(-near, k - 1, axis=1)[:, :k] if k < len(ids) - 1 else np.argsort(-near, axis=1)[:, :k]
    a, b = np.repeat(np.arange(len(ids)), k), best.ravel()
    other = near[a, b] > -2.0
    tied = _spanning(near >= least)
    a, b = np.concatenate([a[other], tied[0]]), np.concatenate([b[other], tied[1]])
    ties = np.arange(len(a)) >= other.sum()
    return pa.RecordBatch.from_pydict({"a": ids[a], "b": ids[b], "near": near[a, b], "ties": ties})


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Consecutive rows with equal values in the first columns; a partition is sorted by them."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        change = np.zeros(max(0, len(table) - 1), bool)
        for k in range(keys):
            codes = table.column(k).combine_chunks().to_numpy(zero_copy_only=False)
            change |= codes[1:] != codes[:-1]
        cuts = [0, *(np.nonzero(change)[0] + 1).tolist()]
        for low, high in zip(cuts, cuts[1:], strict=False):
            yield table.slice(low, high - low)
        rest = table.slice(cuts[-1])
    if rest is not None and len(rest):
        yield rest


def _best(edges: DataFrame, most: int) -> DataFrame:
    """Each vector's nearest ones among the edges found, by ``place``, and every edge that ties groups together."""
    order = W.partitionBy("a").orderBy(F.col("near").desc(), "b")
    pairs = edges.groupBy("a", "b").agg(F.max("near").alias("near"), F.max("ties").alias("ties"))
    return pairs.withColumn("place", F.row_number().over(order)).where((F.col("place") <= most) | F.col("ties"))


def first_graph(nodes: DataFrame, most: int, least: float, turn: int) -> DataFrame:
    """Neighbours found in runs of the vectors sorted by signs of random projections, which are new ones each turn."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _unit(batch["vec"])
            for sorting in range(SORTINGS):
                signs = rows @ np.random.default_rng(turn * SORTINGS + sorting).standard_normal((rows.shape[1], SIGNS)) > 0
                code = signs @ (1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), sorting, np.int32)), batch["label"], pa.array(code), batch["node"], batch["part"], batch["vec"]],
                    ["sorting", "label", "code", "node", "part", "vec"],
                )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, 2):
            ids, parts, rows = table["node"].to_numpy(), table["part"].to_numpy(), _unit(table["vec"].combine_chunks())
            for low in range(0, max(1, len(ids) - RUN), RUN):
                run = slice(low, low + 2 * RUN)
                if len(ids[run]) > 1:
                    yield _nearest(ids[run], parts[run], rows[run] @ rows[run].T, most, least)

    tasks = shuffle_partitions(nodes.sparkSession)
    coded = nodes.select("label", "node", "part", "vec").mapInArrow(
        signed, f"sorting int, label {dict(nodes.dtypes)['label']}, code bigint, node bigint, part bigint, vec {dict(nodes.dtypes)['vec']}"
    )
    runs = coded.repartitionByRange(tasks, "sorting", "label", "code", "node").sortWithinPartitions("sorting", "label", "code", "node")
    return _best(runs.mapInArrow(compared, _FOUND), most)


def descend(nodes: DataFrame, graph: DataFrame, inner: DataFrame, most: int, least: float) -> DataFrame:
    """One round: vectors that share a neighbour, in either direction, are compared unless they are in one group.

    ``inner`` has neighbours inside the groups, which only lead to others.
    """
    lists = graph.where(F.col("place") <= most).select("a", "b", "near").unionByName(inner)
    back = lists.select(F.col("b").alias("a"), F.col("a").alias("b"), "near", F.lit(False).alias("ties"))
    around = lists.select("a", "b").unionByName(_best(back, most).select("a", "b")).unionByName(nodes.select(F.col("node").alias("a"), F.col("node").alias("b")))
    meeting = around.distinct().join(nodes.select(F.col("node").alias("b"), "part", "vec"), "b").select("a", "b", "part", "vec")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, 1):
            if len(table) > 1:
                rows = _unit(table["vec"].combine_chunks())
                yield _nearest(table["b"].to_numpy(), table["part"].to_numpy(), rows @ rows.T, most, least)

    met = meeting.repartition(shuffle_partitions(nodes.sparkSession), "a").sortWithinPartitions("a").mapInArrow(compared, _FOUND)
    return _best(graph.drop("place").unionByName(met), most)


def _named(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Vectors with their group as ``part``; without links each is its own."""
    return nodes.join(groups, "node", "left").select("node", "label", "vec", F.coalesce("component", "node").alias("part"))


def _audit(nodes: DataFrame, groups: DataFrame, least: float) -> tuple[float, DataFrame]:
    """Share of a vector's links that stay inside the groups, as a mean over a sample's vectors with links, and those that don't."""
    named = _named(nodes, groups).withColumnRenamed("part", "component")
    few = named.orderBy(F.xxhash64("node")).limit(AUDITED).toArrow()
    if not len(few):
        return 1.0, nodes.sparkSession.createDataFrame([], _EDGE)
    asked = [few[c].to_numpy() for c in ("node", "label", "component")]
    own = _unit(few["vec"].combine_chunks())

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, label, component = (batch[c].to_numpy() for c in ("node", "label", "component"))
            rows = _unit(batch["vec"])
            both = min(own.shape[1], rows.shape[1])
            near = own[:, :both] @ rows[:, :both].T
            hit = (near >= least) & (asked[1][:, None] == label) & (asked[0][:, None] != node)
            out = hit & (asked[2][:, None] != component)
            q, r = np.nonzero(out)
            yield _edges(asked[0][q], node[r], near[q, r])
            yield _edges(asked[0], np.full(len(own), -1), hit.sum(axis=1).astype(float))

    rows = named.mapInArrow(found, _EDGE).checkpoint()
    counts = rows.groupBy("a").agg(F.sum(F.when(F.col("b") < 0, F.col("near"))).alias("every"), F.count(F.when(F.col("b") >= 0, 1)).alias("lost"))
    recall = counts.where("every > 0").agg(F.avg(1 - F.col("lost") / F.col("every"))).first()[0]
    return 1.0 if recall is None else recall, rows.where("b >= 0")


def _count_links(nodes: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """``(node, others)``: how many rows with other vectors each vector links to, by comparing each group in blocks."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / GROUP_BLOCK).alias("blocks"))
    members = groups.join(nodes, "node").join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    pairs = members.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).select(
        "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "n", "vec"
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, 3):
            rows, ids, weight, own = _unit(table["vec"].combine_chunks()), *(table[c].to_numpy() for c in ("node", "n", "own"))
            hit = rows @ rows.T >= least
            np.fill_diagonal(hit, False)
            if table["i"][0].as_py() != table["j"][0].as_py():
                hit &= own[:, None] != own
            yield pa.RecordBatch.from_pydict({"node": ids, "others": hit @ weight})

    keys = ["component", "i", "j"]
    dealt = pairs.repartition(shuffle_partitions(nodes.sparkSession), *keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(counted, "node bigint, others bigint").groupBy("node").agg(F.sum("others").alias("others"))


def near_vector_groups(vectors: DataFrame, vec_id: str = "vec_id", vec: str = "embedding", label: str = "label", least: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id that links lead to, its own
    included) and ``kept`` (whether it is that row). Vectors that are null,
    empty or zero, or hold null or non-finite numbers, and those without a label
    link with nothing; vectors of different lengths don't link either. Equal
    rows link with each other.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    fine = F.forall("vec", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vec", lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("kind"), F.col(vec).alias("vec"))
    rows = rows.withColumn("key", F.when(F.coalesce(fine & F.col("kind").isNotNull(), F.lit(False)), F.sha2(F.to_json(F.struct("kind", "vec")), 256)))
    nodes = (
        rows.where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n"), F.first("vec").alias("vec"), F.first(F.xxhash64("kind", F.size("vec"))).alias("label"))
        .select(F.monotonically_increasing_id().alias("node"), "*")
        .checkpoint()
    )
    most, turn = NEIGHBOURS, 0
    active = nodes.withColumn("part", F.col("node"))
    links = inner = spark.createDataFrame([], _EDGE)
    while True:
        places = active.count()
        graph = first_graph(active, most, least, turn).checkpoint()
        while True:
            after = descend(active, graph, inner, most, least).checkpoint()
            new = after.where(F.col("place") <= most).join(graph, ["a", "b"], "left_anti").count()
            graph = after
            if new <= SETTLED * places * most:
                break
        linked = graph.where(F.col("near") >= least)
        links = links.unionByName(linked.select("a", "b", "near"))
        groups = link_components(links).checkpoint()
        inner = inner.unionByName(linked.where(F.col("place") <= most).select("a", "b", "near"))
        saturated = linked.where(F.col("place") == most).select(F.col("a").alias("node"))
        active = _named(nodes.join(saturated, "node", "left_semi"), groups).checkpoint()
        if active.isEmpty():
            recall, lost = _audit(nodes, groups, least)
            links = links.unionByName(lost)
            if recall >= RECALL:
                break
            inner, most = inner.unionByName(lost), 2 * most
            active = _named(nodes, groups).checkpoint()
        turn += 1
    groups = link_components(links).checkpoint() if recall < 1 else groups

    named = (
        nodes.select("node", "key", "first_id", "n")
        .join(groups, "node", "left")
        .join(_count_links(nodes.select("node", "n", "vec"), groups, least), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("smallest"))
    answers = named.join(smallest, "component").select("key", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "smallest")
    component_id = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("smallest"))
    return rows.select("vec_id", "key").join(answers, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component_id.cast("long").alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
