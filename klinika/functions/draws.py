"""Seeded pseudo-random draws as pure column expressions.

A draw is a hash of (seed, tag, key): ``tag`` names the column being drawn
and ``key`` identifies the row. The result does not depend on partitioning
or execution order (unlike ``rand(seed)``), so a recomputed partition gives
the same values, and different tags give independent columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_hash(seed: int, tag: str, *key: Column) -> Column:
    """A non-negative 62-bit hash of (seed, tag, key...)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), *key), F.lit(1 << 62))


def draw_int(h: Column, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi], both ends included."""
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("int")


def draw_choice(h: Column, values: list[str] | Column) -> Column:
    """Uniform pick from a list of values (or an array column)."""
    arr = F.array(*[F.lit(v) for v in values]) if isinstance(values, list) else values
    return F.element_at(arr, (F.pmod(h, F.size(arr)) + 1).cast("int"))


def draw_digits(seed: int, tag: str, key: Column, n: int) -> Column:
    """A string of ``n`` uniform decimal digits, drawn four at a time."""
    parts = []
    for i in range(0, n, 4):
        width = min(4, n - i)
        d = F.pmod(draw_hash(seed, f"{tag}:{i}", key), F.lit(10**width))
        parts.append(F.lpad(d.cast("string"), width, "0"))
    return F.concat(*parts)
