"""Left outer equi-joins that stay fast when one key holds a large share of rows.

Registrations are the large, preserved side of every join. Two cases:

* The right side is a lookup whose rows and bytes are checked against bounds; it
  is broadcast, so the registrations are never shuffled for it.
* The right side may be large (patients). It is joined with a shuffle, and
  keys that hold many left rows (such as a walk-in account, or NULL) are
  salted: their left rows are spread over ``salt_buckets`` sub-keys and the
  few matching right rows are copied to each sub-key. Hot keys are found from
  a sample of the left side, capped at ``max_hot_keys`` so the list
  has a proven size; the list is fetched once so both join sides agree.
  Salting changes only where rows are processed, never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def broadcast_if_small(df: DataFrame, max_rows: int, max_bytes: int = 200_000_000) -> tuple[DataFrame, bool]:
    """Hint ``df`` for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes as text.

    The count is one cheap job over a small table; beyond the bounds the caller
    gets the DataFrame back unhinted and should use a shuffle join.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    n, held = df.limit(max_rows + 1).agg(F.count("*"), F.coalesce(size, F.lit(0))).first()
    if n <= max_rows and held <= max_bytes:
        return F.broadcast(df), True
    return df, False


def hot_keys(
    left: DataFrame,
    key: str,
    sample_fraction: float = 0.01,
    min_sampled_rows: int = 50,
    max_hot_keys: int = 64,
    seed: int = 17,
) -> list:
    """Non-NULL keys holding many left rows, estimated from a sample.

    At most ``max_hot_keys`` keys are returned (the heaviest ones), so the
    list has a fixed size bound. It is fetched once and used as a literal on
    both sides of a salted join, so both sides always agree on which keys
    are salted. Missing a moderately heavy key only costs speed, never
    correctness.
    """
    sampled = (
        left.select(key)
        .where(F.col(key).isNotNull())
        .sample(fraction=sample_fraction, seed=seed)
        .groupBy(key)
        .count()
        .where(F.col("count") >= min_sampled_rows)
    )
    top = sampled.orderBy(F.col("count").desc(), F.col(key)).limit(max_hot_keys)
    return [r[0] for r in top.collect()]


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_buckets: int = 32,
    hot: list | None = None,
    row_hash: Column | None = None,
) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` with hot and NULL keys spread out.

    The output has the left columns in order, then the right's non-key
    columns. Left rows of hot keys and of NULL keys get a salt from a hash of
    the whole row (so a recomputed partition gets the same salts); right rows
    of hot keys are copied once per salt. NULL keys never match, so their
    rows need no copies on the right.
    """
    if hot is None:
        hot = hot_keys(left, key)
    if row_hash is None:
        row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    left_cols = left.columns
    right_cols = [c for c in right.columns if c != key]
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)

    l = left.withColumn(
        SALT,
        F.when(is_hot | F.col(key).isNull(), F.pmod(row_hash, F.lit(salt_buckets))).otherwise(F.lit(0)),
    )
    r = right.withColumn(
        SALT,
        F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))),
    )
    joined = l.join(r, [key, SALT], "left")
    return joined.select(*[F.col(c) for c in left_cols], *[F.col(c) for c in right_cols])


def lookup_left_join(
    left: DataFrame,
    lookup: DataFrame,
    key: str,
    max_broadcast_rows: int = 1_000_000,
    salt_buckets: int = 32,
) -> DataFrame:
    """Left join against a lookup: broadcast when its size is within the bound.

    Keeps the left columns first, in order, followed by the lookup's other
    columns. Keys match only when exactly equal; NULL never matches.
    """
    small, is_small = broadcast_if_small(lookup, max_broadcast_rows)
    if is_small:
        right_cols = [c for c in lookup.columns if c != key]
        return left.join(small, key, "left").select(*left.columns, *right_cols)
    return salted_left_join(left, lookup, key, salt_buckets=salt_buckets)
