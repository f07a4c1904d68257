"""The visit data mart and the checks that run on it before publishing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from klinika.operators.enrich import with_medicine, with_patient
from klinika.schemas import MART_COLUMNS


def build_mart(
    visits: DataFrame,
    patients: DataFrame,
    symptom_lookup: DataFrame,
    medicine_lookup: DataFrame,
    salt_buckets: int = 32,
    carry: tuple[str, ...] = (),
    hot: list | None = None,
) -> DataFrame:
    """The masked, enriched 15-column mart: one lazy plan.

    Every registration row is kept, repeats included. Patient attributes come
    from a left join on id_pasien (contacts masked before the join), then
    diagnosis and medicine from the broadcast lookups. Nothing is filtered,
    trimmed or deduplicated, so repeated keys multiply rows. ``carry`` names
    extra registration columns to keep in front of the mart columns. Pass
    frequent patient ids as ``hot`` if ``visits`` is costly to compute: without
    them they are found by a job of its own over its ids.
    """
    enriched = with_medicine(with_patient(visits, patients, salt_buckets, carry, hot), symptom_lookup, medicine_lookup)
    return project_mart(enriched, carry)


def project_mart(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Keep the 15 mart columns in their fixed order (after any ``carry`` columns); drop the rest."""
    return df.select(*carry, *MART_COLUMNS)


def preview(mart: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in ascending order of all columns, NULLs first.

    A top-n: each partition keeps its best ``n`` rows before one small merge.
    """
    return mart.orderBy(*[F.col(c).asc_nulls_first() for c in mart.columns]).limit(n)


def _unmasked() -> Column:
    """Whether a mart row's phone or email is not in masked form."""
    phone_ok = F.regexp_like(F.col("nomor_telepon"), F.lit(r"(?s)^\+62\*{10}.{0,2}\z"))
    email_ok = F.regexp_like(F.col("email"), F.lit(r"(?s)^.{0,3}\*{9}@.*\z"))
    return (F.col("nomor_telepon").isNotNull() & ~phone_ok) | (F.col("email").isNotNull() & ~email_ok)


def privacy_violations(mart: DataFrame) -> DataFrame:
    """Mart rows whose phone or email is not in masked form (none for a correct mart)."""
    return mart.where(_unmasked()).select("id_pendaftaran", "nomor_telepon", "email")


class PrivacyCheckFailed(RuntimeError):
    """Raised when a mart about to be published holds unmasked contacts."""


def write_masked(mart: DataFrame, write: Callable[[DataFrame], None]) -> None:
    """Pass the mart to ``write``, and raise if a row that it wrote has unmasked contacts.

    Rows are counted while they are written, so the mart isn't read again.
    """
    seen = Observation()
    example = F.min(F.when(_unmasked(), F.col("id_pendaftaran")))
    write(mart.observe(seen, F.count_if(_unmasked()).alias("unmasked"), example.alias("example")))
    found = seen.get
    if found.get("unmasked"):
        raise PrivacyCheckFailed(f"{found['unmasked']} mart rows have unmasked contacts, e.g. registration {found['example']}")


def fanout(visits: DataFrame, mart: DataFrame) -> DataFrame:
    """Registrations the mart's joins multiplied: mart rows above source rows.

    Ids from both sides are counted in one grouping over their tagged union
    (map-side combined), so a hot id costs one partial row per task.
    """
    ids = visits.select("id_pendaftaran", F.lit(1).alias("_side")).unionByName(
        mart.select("id_pendaftaran", F.lit(2).alias("_side"))
    )
    counts = ids.groupBy("id_pendaftaran").agg(
        F.count(F.when(F.col("_side") == 1, 1)).alias("baris_kunjungan"),
        F.count(F.when(F.col("_side") == 2, 1)).alias("baris_mart"),
    )
    return counts.where(F.col("baris_mart") > F.col("baris_kunjungan"))


def _row_digest(columns: list[str]) -> Column:
    """16 bytes that stand for a whole row: the MD5 of its values, each with its length, NULL told apart."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.md5(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])))


def _side_counts(a: DataFrame, b: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per distinct whole row (NULL equal to NULL): its count in ``a`` (na) and in ``b`` (nb).

    One grouping over the tagged union, combined on the map side. Only each
    row's digest and the ``keep`` columns are shuffled, not the wide rows.
    """
    cols = [*keep, _row_digest(a.columns).alias("_row")]
    tagged = a.select(*cols, F.lit(1).alias("_side")).unionByName(b.select(*cols, F.lit(2).alias("_side")))
    return tagged.groupBy(*keep, "_row").agg(
        F.count(F.when(F.col("_side") == 1, 1)).alias("na"), F.count(F.when(F.col("_side") == 2, 1)).alias("nb")
    )


def row_multiset_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Compare two tables as multisets of whole rows (NULL equal to NULL).

    One row: baris_sumber, baris_salinan, hanya_sumber (rows by which ``a``
    exceeds ``b``, summed over distinct rows) and hanya_salinan (the reverse).
    """
    j = _side_counts(a, b)
    totals = j.agg(
        F.sum("na").cast("long").alias("baris_sumber"),
        F.sum("nb").cast("long").alias("baris_salinan"),
        F.sum(F.greatest(F.col("na") - F.col("nb"), F.lit(0))).cast("long").alias("hanya_sumber"),
        F.sum(F.greatest(F.col("nb") - F.col("na"), F.lit(0))).cast("long").alias("hanya_salinan"),
    )
    return totals.select(*[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in totals.columns])


def change_report(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Registrations whose multiset of mart rows differs between two marts.

    One row per changed id: baris_lama, baris_baru and status 'baru' (new),
    'hilang' (gone) or 'berubah' (changed). Whole rows are counted on both
    sides in one grouping, then summed per id.
    """
    rows = _side_counts(old_mart, new_mart, keep=("id_pendaftaran",))
    per_id = rows.groupBy("id_pendaftaran").agg(
        F.sum("na").cast("long").alias("baris_lama"),
        F.sum("nb").cast("long").alias("baris_baru"),
        F.max(F.when(F.col("na") != F.col("nb"), 1).otherwise(0)).alias("_diff"),
    )
    status = (
        F.when(F.col("baris_lama") == 0, F.lit("baru"))
        .when(F.col("baris_baru") == 0, F.lit("hilang"))
        .otherwise(F.lit("berubah"))
    )
    return per_id.where(F.col("_diff") == 1).select(
        "id_pendaftaran", "baris_lama", "baris_baru", status.alias("status")
    )


