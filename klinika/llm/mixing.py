"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a series of slots of equally many words. Slot numbers are van der
Corput points: written in base two with the digits reversed, they fill the
unit interval evenly from the start. Cumulative weights divide the interval
among the sources, so at every length of the series each source has had
about its share. The r-th slot of a source takes the r-th block of that
source: its documents in shuffled order, cut where a block's words are full.
A source that is wanted more than once starts again from its first block.
Only what has a slot is in the mix.

Everything is DataFrame operations. Running totals are taken in two steps
(within a hashed or numbered part, then over the parts' sums), so a source
that holds a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLOCK = 1 << 16
PARTS = 1024
#: ASCII white space parts words.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _running(rows: DataFrame, part: str, order: list, totals: dict[str, Column]) -> DataFrame:
    """Add the sum over earlier rows of the same source, in the order of ``part`` and then ``order``."""
    sums = rows.groupBy("source_key", part).agg(*[F.sum(c).alias(f"_{n}") for n, c in totals.items()])
    earlier = W.partitionBy("source_key").orderBy(part).rowsBetween(W.unboundedPreceding, -1)
    before = sums.select("source_key", part, *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in totals])
    within = W.partitionBy("source_key", part).orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    own = rows.select("*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(n) for n, c in totals.items()])
    return own.join(before, ["source_key", part]).withColumns({n: F.col(n) + F.col(f"_{n}") for n in totals}).drop(*[f"_{n}" for n in totals])


def source_targets(sizes: DataFrame, share: float, least: float = 0.0, most: float = 2.0) -> DataFrame:
    """Add ``target`` words to a table of ``source_size`` and ``weight`` per source.

    Together the targets are ``share`` times all sizes. Every source first gets
    ``least`` times its size. The rest goes by weight, but no target exceeds
    ``most`` times its source's size; what is over goes to the others by weight.
    """
    room = (most - least) * F.col("source_size")
    every = W.partitionBy()
    # In order of room per weight: is a source full when those before it are full and the rest share by weight?
    fuller = W.orderBy("_ratio", "source_key").rowsBetween(W.unboundedPreceding, -1)
    ranked = sizes.withColumns({"_room": room, "_ratio": room / F.col("weight")})
    left = (share - least) * F.sum("source_size").over(every)
    level = (left - F.coalesce(F.sum("_room").over(fuller), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(fuller), F.lit(0))
    )
    marked = ranked.withColumns({"_left": left, "_full": F.col("_ratio") <= level})
    full_room = F.coalesce(F.sum(F.when(F.col("_full"), F.col("_room"))).over(every), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("weight"))).over(every)
    shared = F.col("weight") * (F.col("_left") - full_room) / open_weight
    extra = F.when(F.col("_full"), F.col("_room")).otherwise(shared)
    return marked.withColumn("target", least * F.col("source_size") + extra).drop("_room", "_ratio", "_left", "_full")


def cycled_weights(weights: list[int]) -> Column:
    """Weights for sources in code point order, null last, repeating the given list."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")


def _slots(sources: DataFrame, block: int) -> DataFrame:
    """The schedule: ``(source_key, block, copies)``, where copies lists each ``slot`` that a block of a source fills.

    ``copy`` says for the how-manieth time the block is due, and ``room`` how
    many of its words the slot takes: all but for the last slot of a source.
    """
    size, target = F.greatest("source_size", F.lit(1)), F.floor(F.col("target") + 1e-6)
    turns, blocks = F.floor(target / size), F.ceil(size / block)
    # A source without words has one slot, which takes its empty documents.
    need = F.when(F.col("source_size") == 0, 1).otherwise(turns * blocks + F.ceil((target - turns * size) / block))
    needs = sources.select("source_key", size.alias("size"), target.alias("words"), blocks.alias("blocks"), need.alias("need")).where("need > 0")
    edges = needs.select(
        "*",
        (F.sum("need").over(W.orderBy("source_key")) - F.col("need")).alias("low"),
        F.greatest(F.ceil(F.log2(F.sum("need").over(W.partitionBy()))), F.lit(1)).cast("int").alias("digits"),
    )
    stretch = 1 << 16
    points = (
        edges.select("*", F.explode(F.expr(f"sequence(low, low + need - 1, {stretch})")).alias("first"))
        .repartition("source_key", "first")
        .select("*", F.explode(F.expr(f"sequence(first, least(first + {stretch}, low + need) - 1)")).alias("point"))
    )
    turned = F.conv(F.reverse(F.lpad(F.bin("point"), F.col("digits"), F.lit("0"))), 2, 10).cast("long")
    timed = points.select("source_key", "size", "words", "blocks", "digits", turned.alias("slot"))
    timed = timed.withColumn("stage", F.floor(F.col("slot") * PARTS / F.pow(F.lit(2.0), "digits")))
    ranked = _running(timed, "stage", [F.col("slot")], {"rank": F.lit(1)})
    due = ranked.withColumns({"copy": F.floor(F.col("rank") / F.col("blocks")), "block": F.col("rank") % F.col("blocks")})
    room = F.least(F.lit(block), F.col("size") - F.col("block") * block, F.col("words") - F.col("copy") * F.col("size") - F.col("block") * block)
    one = F.struct(F.col("copy").cast("int").alias("copy"), "slot", room.cast("long").alias("room"))
    return due.groupBy("source_key", "block").agg(F.sort_array(F.collect_list(one)).alias("copies"))


def mix(
    docs: DataFrame,
    size: Column,
    weight: Column,
    share: float = 1.5,
    least: float = 0.0,
    most: float = 2.0,
    block: int = BLOCK,
    source: str = "source",
    doc_id: str = "doc_id",
    cut: bool = True,
) -> DataFrame:
    """Schedule documents so that each source's words meet its target.

    Returns ``row`` (the input row), ``size``, ``source_size``, ``target``,
    ``place`` (position of the document in its source) and, for every slot that
    takes words of the document, ``copy`` (0, 1, ...), ``slot`` (its time in the
    mix) and ``words`` taken. A document that reaches over several blocks has a
    row for each. With ``cut=False`` documents stay whole instead: each belongs to
    the block where it begins, and a source may exceed its target by one document.
    A document without a slot has one row with null in these three.

    Null sources are a source of their own. Documents without words are taken
    with the word before them. The order within a source follows hashes of id
    and contents, so a repeated run gives the same mix.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("row")[source]), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), size.alias("size")).withColumn("source_key", key)
    rows = rows.withColumn("chance", F.xxhash64(F.lit("mix"), F.col("row")[doc_id]))
    rows = rows.withColumn("part", F.pmod(F.col("chance"), F.lit(PARTS)))
    sizes = rows.groupBy("source_key").agg(F.first(F.col("row")[source]).alias("source"), F.sum("size").alias("source_size"))
    sources = source_targets(sizes.withColumn("weight", weight), share, least, most)
    order = [F.col("chance"), F.col("row")[doc_id], F.col("size"), F.xxhash64("row")]
    placed = _running(rows, "part", order, {"start": F.col("size"), "place": F.lit(1)}).drop("part", "chance")

    begin = F.when(F.col("size") > 0, F.col("start")).otherwise(F.greatest(F.col("start") - 1, F.lit(0)))
    first, last = F.floor(begin / block), F.floor(F.greatest(F.col("start") + F.col("size") - 1, begin) / block)
    parts = placed.withColumn("_begin", begin).withColumn("block", F.explode(F.sequence(first, last)) if cut else first)
    # Where the document begins and ends in the block.
    low = F.greatest(F.col("_begin") - F.col("block") * block, F.lit(0))
    high = F.least(F.col("start") + F.col("size") - F.col("block") * block, F.lit(block))
    room = F.col("_copy")["room"]
    words = F.greatest(F.least(high, room) - low, F.lit(0)) if cut else F.col("size")
    found = (
        parts.join(_slots(sources, block), ["source_key", "block"], "left")
        .join(sources.select("source_key", "source_size", "target"), "source_key")
        .withColumn("copies", F.filter("copies", lambda c: (low < c["room"]) | (F.col("source_size") == 0)))
        .withColumn("_copy", F.explode_outer("copies"))
    )
    return found.select(
        "row", "size", "source_key", "source_size", "target", "place", "_copy.copy", "_copy.slot", F.when(F.col("_copy").isNotNull(), F.least(words, "size")).alias("words")
    )


def words_taken(mixed: DataFrame) -> DataFrame:
    """One row per document of a mix, with ``taken`` (its words in the mix, repeats counted) and its first ``slot``.

    Input columns with the names of new ones are replaced.
    """
    new = ["size", "source_size", "target", "taken", "slot"]
    others = [F.col("row")[c].alias(c) for c in mixed.schema["row"].dataType.names if c not in new]
    return (
        mixed.groupBy("source_key", "place")
        .agg(
            *[F.first(c).alias(c) for c in ("row", "size", "source_size", "target")],
            F.coalesce(F.sum("words"), F.lit(0)).alias("taken"),
            F.min("slot").alias("slot"),
        )
        .select(*others, *new)
    )
