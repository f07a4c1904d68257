"""Identifier formats and text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sequence_id(seq: Column, prefix: str = "P", width: int = 3) -> Column:
    """``prefix`` plus the number padded with zeros to at least ``width`` digits.

    'P007', 'P999', 'P1200'. Unlike ``lpad`` this never cuts long numbers, and
    a NULL number gives NULL rather than the text 'null'.
    """
    return F.when(seq.isNotNull(), F.format_string(f"{prefix}%0{width}d", seq.cast("long")))


def dated_id(day: Column, seq: Column, prefix: str = "REG", width: int = 3) -> Column:
    """Registration id: prefix, the day as yyyyMMdd and the padded running number."""
    return F.concat(F.lit(prefix), F.date_format(day, "yyyyMMdd"), sequence_id(seq, "", width))


def email_from_name(name: Column, domain: str = "email.com") -> Column:
    """The registration rule for emails: lower-cased name, spaces as dots, then the domain."""
    return F.concat(F.replace(F.lower(name), F.lit(" "), F.lit(".")), F.lit("@" + domain))


def local_part_rule(name: Column) -> Column:
    """Expected email local part for a name: lower-cased, each space turned into '.'."""
    return F.replace(F.lower(name), F.lit(" "), F.lit("."))


# Unicode-aware white space, including the separator controls Python counts as space.
WHITE_SPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def normalise_text(col: Column) -> Column:
    """Trim white space, collapse inner runs of white space to one space, lower-case."""
    return F.lower(F.trim(F.regexp_replace(col, WHITE_SPACE_RUN, " ")))


def is_blank(col: Column) -> Column:
    """True for NULL or text made only of white space."""
    return col.isNull() | F.regexp_like(col, F.lit(r"(?U)^[\s\x1c-\x1f]*$"))


def _month_or_other(month: Column) -> Column:
    """``month`` if it is a yyyyMM between 1900 and 2099, else 'lain', so partitions stay few whatever the values."""
    real = F.regexp_like(month, F.lit("^(19|20)[0-9]{2}(0[1-9]|1[0-2])$"))
    return F.when(F.coalesce(real, F.lit(False)), month).otherwise(F.lit("lain"))


def id_month(id_col: Column) -> Column:
    """The yyyyMM inside a registration id ('lain' when there is none).

    It never changes for an id, so tables partitioned by it are upserted by
    rewriting only the partitions of the ids involved.
    """
    return _month_or_other(F.substring(id_col, 4, 6))


def date_month(day: Column) -> Column:
    """The yyyyMM of a date ('lain' when it is NULL or centuries off)."""
    return _month_or_other(F.date_format(day, "yyyyMM"))
