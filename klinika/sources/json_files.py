"""Received JSON files: parsing, strict validation, and export.

A received file is one row ``(nama_berkas, diterima_pada, isi)``. Its text is
either one JSON array of records or JSON Lines. Parsing runs as column
expressions on Spark's VARIANT type, one file row at a time and without a
shuffle:

* the file form is decided by its first non-blank character,
* each record is parsed with ``try_parse_json`` (NULL when malformed),
* value types are read with ``schema_of_variant``, so a quoted number is told
  apart from a JSON integer,
* ``parse_json`` ignores text after the first complete value, so a record is
  also rejected when its skeleton (strings and numbers blanked, white space
  removed) is longer than the skeleton of its canonical form: this catches
  stray braces and other trailing garbage.

Accepted records are typed and renamed from display keys to table columns;
rejected records keep their raw text and a reason for quarantine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from klinika.schemas import PATIENT_DISPLAY_KEYS, PATIENT_SCHEMA, VISIT_DISPLAY_KEYS, VISIT_SCHEMA

# A JSON string literal, written with possessive quantifiers so long strings
# cannot overflow the regex engine's stack.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _skeleton(text: Column) -> Column:
    no_strings = F.regexp_replace(text, _JSON_STRING, '""')
    no_space = F.regexp_replace(no_strings, r"[ \t\n\r]+", "")
    return F.regexp_replace(no_space, _JSON_NUMBER, "0")


def strict_parse(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON value, else NULL."""
    v = F.try_parse_json(text)
    # Canonical JSON of a VARIANT only reorders object keys, which keeps the
    # skeleton's length; text after the first value makes the raw one longer.
    whole = F.length(_skeleton(text)) == F.length(_skeleton(F.to_json(v)))
    return F.when(v.isNotNull() & whole, v)


# Unicode white space, as Python's str.isspace() defines it.
_SPACE = r"(?U)[\s\x1c-\x1f]"


def _is_array_text(isi: Column) -> Column:
    return F.regexp_like(isi, F.lit(rf"^{_SPACE}*\["))


def _field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f'$["{key}"]', "variant")


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def validate_records(df: DataFrame, v: str, keys: dict[str, str], schema: T.StructType) -> DataFrame:
    """Add ``alasan`` (first failed check, NULL when accepted) and the typed columns.

    ``v`` names a VARIANT column holding each parsed record (NULL when the
    text did not parse). The work is split into projection layers (fields,
    then their types, then checks) so each expression is computed once per
    record and every layer stays small enough for code generation.
    """
    id_key = next(iter(keys))
    base = df.columns
    fields = {f"_f{i}": _field(F.col(v), display) for i, display in enumerate(keys)}
    df = df.select(*base, _kind(F.col(v)).alias("_kv"), *[c.alias(n) for n, c in fields.items()])
    kinds = {f"_k{i}": _kind(F.col(f"_f{i}")) for i in range(len(keys))}
    df = df.select("*", *[c.alias(n) for n, c in kinds.items()])

    checks: list[tuple[Column, str]] = [
        (F.col(v).isNotNull(), "json_rusak"),
        (F.coalesce(F.col("_kv").startswith("OBJECT"), F.lit(False)), "bukan_objek"),
        (F.coalesce(F.col("_k0") == "STRING", F.lit(False)), "id_bukan_teks"),
    ]
    values = []
    for i, (display, column) in enumerate(keys.items()):
        x, k = F.col(f"_f{i}"), F.col(f"_k{i}")
        absent_or_null = x.isNull() | (k == "VOID")
        dtype = schema[column].dataType
        if isinstance(dtype, T.IntegerType):
            as_long = F.try_variant_get(x, "$", "long")
            ok = absent_or_null | ((k == "BIGINT") & as_long.between(_INT_MIN, _INT_MAX))
            checks.append((F.coalesce(ok, F.lit(False)), f"{column}_bukan_bilangan_bulat"))
            values.append(F.when(k == "BIGINT", as_long.cast("int")).alias(column))
            continue
        text = F.try_variant_get(x, "$", "string")
        if display != id_key:
            checks.append((F.coalesce(absent_or_null | (k == "STRING"), F.lit(False)), f"{column}_bukan_teks"))
        if isinstance(dtype, T.DateType):
            parsed = F.try_to_date(text, "yyyy-MM-dd")
            strict = F.coalesce(
                F.regexp_like(text, F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
                & (F.date_format(parsed, "yyyy-MM-dd") == text),
                F.lit(False),
            )
            checks.append((absent_or_null | (k != "STRING") | strict, f"{column}_tidak_valid"))
            values.append(F.when(strict, parsed).alias(column))
        else:
            values.append(text.alias(column))
    reason = F.lit(None).cast("string")
    for ok, code in reversed(checks):
        reason = F.when(~ok, F.lit(code)).otherwise(reason)
    return df.select(*base, reason.alias("alasan"), *values)


def _element_pattern(depth: int = 12) -> str:
    """One element of a JSON array: a text, a number or word, or an object or array nested up to ``depth`` times."""
    nested = rf'[{{\[](?:[^{{}}\[\]"]++|{_JSON_STRING})*+[}}\]]'
    for _ in range(depth):
        nested = rf'[{{\[](?:[^{{}}\[\]"]++|{_JSON_STRING}|{nested})*+[}}\]]'
    return rf'{nested}|{_JSON_STRING}|[^ \t\n\r,{{}}\[\]"]++'


def array_elements(text: Column) -> Column:
    """Raw texts of a JSON array's elements, or NULL when the text isn't exactly one array.

    The array is never one VARIANT, so it may be larger than a VARIANT can be,
    and a repeated key spoils only its own record. Elements are cut out as they
    were received; only those nested too deeply for that come rewritten.
    """
    parsed = F.from_json(text, "array<string>")
    inner = F.regexp_replace(text, r"^[ \t\n\r]*\[", "")
    element = F.lit(_element_pattern())
    raw = F.regexp_extract_all(inner, element, F.lit(0))
    # What is left when every element is a 0: "0,0,0]", or "]" for an empty array.
    rest = F.regexp_replace(F.regexp_replace(inner, element, F.lit("0")), r"[ \t\n\r]+", "")
    exact = F.replace(rest, F.lit(",0"), F.lit("")).isin("0]", "]")
    return F.when(_is_array_text(text) & parsed.isNotNull() & exact, F.when(F.size(raw) == F.size(parsed), raw).otherwise(parsed))


def spread(files: DataFrame) -> DataFrame:
    """Spread file rows over the cluster when they arrive in fewer partitions than cores.

    Parsing is CPU-bound per file; a table of files stored as one large
    Parquet row group would otherwise be parsed by a single task. Inputs that
    are already split (and streaming inputs) are left as they are.
    """
    if files.isStreaming:
        return files
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        return files.repartition(parallelism)
    return files


def parse_files(files: DataFrame) -> DataFrame:
    """One row per file: form, broken flag, and its record texts.

    Columns: nama_berkas, diterima_pada, bentuk ('array' or 'lines'), rusak
    (an array file that does not parse as one JSON value), and ``items``: an
    array of ``struct(mentah, v)`` with each record's raw text and parsed
    value (NULL when it is not exactly one JSON value). A broken file has its
    whole text as the only item. Parsing happens before records are exploded, so later filters on validation results
    cannot pull the parse into their own conditions.
    """
    files = spread(files)
    isi = F.col("isi")
    is_array = _is_array_text(isi)
    elements = array_elements(isi)
    lines = F.filter(F.split(isi, "\n"), lambda s: ~F.regexp_like(s, F.lit(rf"^{_SPACE}*$")))
    from_array = F.transform(elements, lambda e: F.struct(e.alias("mentah"), F.try_parse_json(e).alias("v")))
    broken = F.array(F.struct(isi.alias("mentah"), F.lit(None).cast("variant").alias("v")))
    from_lines = F.transform(lines, lambda t: F.struct(t.alias("mentah"), strict_parse(t).alias("v")))
    return files.select(
        "nama_berkas",
        "diterima_pada",
        F.when(is_array, F.lit("array")).otherwise(F.lit("lines")).alias("bentuk"),
        (is_array & elements.isNull()).alias("rusak"),
        F.when(is_array, F.coalesce(from_array, broken)).otherwise(from_lines).alias("items"),
    )


def explode_records(parsed: DataFrame, keys: dict[str, str], schema: T.StructType, keep_empty: bool = False) -> DataFrame:
    """One row per record: file columns, urutan, mentah, alasan (NULL when accepted), typed values.

    Validation runs on the exploded rows as ordinary column expressions, so
    it is compiled by whole-stage code generation. A broken file yields one row
    whose ``urutan`` is NULL, and with ``keep_empty`` so does a file without records.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    rows = parsed.select("nama_berkas", "diterima_pada", "bentuk", "rusak", explode("items").alias("_pos", "_item"))
    rows = rows.select(
        "nama_berkas",
        F.when(~F.col("rusak"), F.col("_pos") + 1).cast("int").alias("urutan"),
        "diterima_pada",
        "bentuk",
        "rusak",
        F.col("_item.mentah").alias("mentah"),
        F.col("_item.v").alias("_v"),
    )
    reason = F.when(F.col("rusak"), F.lit("berkas_rusak")).otherwise(F.col("alasan"))
    return validate_records(rows, "_v", keys, schema).drop("_v").withColumn("alasan", reason)


def records_of(files: DataFrame, kind: str) -> DataFrame:
    """Every record of every file, validated: see :func:`explode_records`."""
    keys, schema = _kind_spec(kind)
    return explode_records(parse_files(files), keys, schema)


def split_records(records: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantine) from validated records; store these first to parse the files only once."""
    _, schema = _kind_spec(kind)
    file = ("nama_berkas", "urutan", "diterima_pada")
    accepted = records.where(F.col("alasan").isNull()).select(*file, *schema.fieldNames())
    return accepted, records.where(F.col("alasan").isNotNull()).select(*file, "mentah", "alasan")


def ingest(files: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Parse received files of ``kind`` ('pendaftaran' or 'pasien').

    Returns ``(accepted, quarantine)``: accepted has nama_berkas, urutan,
    diterima_pada and the typed columns; quarantine has nama_berkas, urutan
    (NULL for a whole broken file), diterima_pada, mentah (raw text) and
    alasan (reason).
    """
    return split_records(records_of(files, kind), kind)


def _kind_spec(kind: str) -> tuple[dict[str, str], T.StructType]:
    if kind == "pendaftaran":
        return VISIT_DISPLAY_KEYS, VISIT_SCHEMA
    if kind == "pasien":
        return PATIENT_DISPLAY_KEYS, PATIENT_SCHEMA
    raise ValueError(f"unknown file kind {kind!r}")


def audit(files: DataFrame, kind: str) -> DataFrame:
    """Per file: form, broken flag, records, accepted and rejected counts.

    Records of one file come from one input row, so the per-file grouping is
    almost entirely done by map-side partial aggregation.
    """
    keys, schema = _kind_spec(kind)
    records = explode_records(parse_files(files), keys, schema, keep_empty=True)
    return records.groupBy("nama_berkas", "diterima_pada", "bentuk", "rusak").agg(
        F.count("urutan").cast("long").alias("catatan"),
        F.count(F.when(F.col("urutan").isNotNull() & F.col("alasan").isNull(), 1)).cast("long").alias("diterima"),
    ).select(
        F.lit(kind).alias("jenis"),
        "nama_berkas",
        "diterima_pada",
        "bentuk",
        "rusak",
        "catatan",
        "diterima",
        (F.col("catatan") - F.col("diterima")).alias("ditolak"),
    )


def export_json(df: DataFrame, path: str, keys: dict[str, str]) -> None:
    """Write rows as JSON Lines keyed by display names, replacing earlier output in ``path``.

    NULL fields are written as JSON null, dates as yyyy-MM-dd, and non-ASCII
    text unescaped in UTF-8. The new files are written completely before the
    earlier export's files are moved into a folder whose name begins with
    ``_``, which Spark's readers skip. So a failed export leaves the old one,
    and nothing is deleted. Other files in ``path`` stay where they are.
    """
    by_column = {column: display for display, column in keys.items()}
    out = df.select(*[F.col(c).alias(by_column[c]) for c in df.columns if c in by_column])
    run = uuid.uuid4().hex
    new, old = f"{path}/_new-{run}", f"{path}/_replaced-{run}"
    out.write.options(ignoreNullFields="false", dateFormat="yyyy-MM-dd", encoding="UTF-8").json(new)

    context = df.sparkSession.sparkContext
    to_path = context._jvm.org.apache.hadoop.fs.Path
    files = to_path(path).getFileSystem(context._jsc.hadoopConfiguration())

    def move(source: str, target: str) -> None:
        names = [f.getPath().getName() for f in files.listStatus(to_path(source)) if f.isFile()]
        names = [n for n in names if n.startswith("part-") and ".json" in n]
        if names:
            files.mkdirs(to_path(target))
        for name in names:
            if not files.rename(to_path(f"{source}/{name}"), to_path(f"{target}/{name}")):
                raise OSError(f"could not move {name} from {source} to {target}")

    move(path, old)
    move(new, path)


def read_exported(spark, path: str, keys: dict[str, str], types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Read the current export back, naming each key lower-cased with '_' for spaces."""
    types = types or {}
    schema = T.StructType([T.StructField(k, types.get(k, T.StringType())) for k in keys])
    df = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    return df.select(*[F.col(f"`{k}`").alias(k.lower().replace(" ", "_")) for k in keys])


def files_from_folder(spark, path: str | list[str]) -> DataFrame:
    """Received files as rows, from folders or globs of JSON files (one row per file)."""
    return spark.read.format("binaryFile").load(path).select(
        F.element_at(F.split("path", "/"), -1).alias("nama_berkas"),
        F.col("modificationTime").cast("timestamp_ntz").alias("diterima_pada"),
        F.decode("content", "UTF-8").alias("isi"),
    )
