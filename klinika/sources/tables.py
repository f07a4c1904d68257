"""Reading the source tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from klinika.schemas import TABLE_SCHEMAS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in its order, cast to its types.

    A cast to the type a column already has is removed by the optimizer, so
    this costs nothing for well-typed input and keeps column pruning intact.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared columns and types."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four tables the mart is built from."""
    return {
        name: read_table(spark, data_dir, name)
        for name in ("data_pendaftaran", "data_pasien", "gejala_to_diagnosis", "diagnosis_to_obat")
    }
