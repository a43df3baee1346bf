"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinic_workload.sources.sinks import shared_folder
from clinic_workload.sources.tables import table_path


def corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table to a new shared folder and read back.

    Cuts the lineage: whatever reads the result survives lost executors without
    computing ``df`` again, and Spark plans with the table's measured size.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_fields(schema: StructType, more: str) -> StructType:
    """A schema with the columns of a DDL string behind its own."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])


def crc_remainder(column: str, divisor: int):
    """CRC-32 of a column's text modulo ``divisor``: a fixed way to split rows into folds."""
    return F.crc32(F.col(column).cast("string")) % divisor


def url_host(url: str | None) -> str:
    """Lower-case host of a URL; empty if there is none."""
    if not url or "://" not in url:
        return ""
    try:
        return urlsplit(url).netloc.lower()
    except ValueError:
        return ""
