"""Contact masking.

Both masks keep only a few characters of the original value. They are plain
column expressions, so they run inside whole-stage code generation. Spark's
``F.mask`` keeps the input length, which is why it is not used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_phone(col: ColumnOrName, prefix: str = "+62", stars: int = 10, keep: int = 2) -> Column:
    """'+62', ten '*' and the last two characters of the number.

    Length, country code and punctuation of the input do not matter; a value
    shorter than ``keep`` is kept whole. NULL stays NULL.
    """
    return F.concat(F.lit(prefix + "*" * stars), F.right(_col(col), F.lit(keep)))


def mask_email(col: ColumnOrName, keep: int = 3, stars: int = 9) -> Column:
    """First three characters of the address, nine '*', '@' and the domain part.

    The domain part is the text between the first and the second '@' (to the
    end when there is no second '@'). An address without '@' masks to NULL.
    """
    c = _col(col)
    return F.concat(
        F.left(c, F.lit(keep)),
        F.lit("*" * stars + "@"),
        F.get(F.split(c, "@"), 1),
    )
