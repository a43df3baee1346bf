"""Reading the input extracts with their declared schemas."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinic_workload.sources.schemas import SCHEMAS


#: Rows of one part where rows are dealt out by size. A task's sorts and hash tables then hold
#: this many, however large the tables grow.
PART_ROWS = 500_000


class SchemaMismatch(ValueError):
    """An input file lacks a declared column or stores it with another type."""


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    have = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        kind = have.get(field.name.lower())
        if kind is None:
            problems.append(f"missing column {field.name}")
        elif kind != field.dataType:
            problems.append(f"{field.name} is {kind.simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def _layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``file, layout``: the columns and types named in each file's Parquet footer."""
    for batch in batches:
        files, layouts = batch.column(0).to_pylist(), []
        for file in files:
            system, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
            with system.open_input_file(path) as source:
                layouts.append(pq.read_schema(source).remove_metadata().to_string(show_field_metadata=False))
        yield pa.record_batch({"file": files, "layout": layouts})


def check_files(spark: SparkSession, name: str, path: str) -> None:
    """Check every part file of an extract against its declared schema.

    Tasks read the footers (no data) and group the files by their columns; the
    driver then looks at one file of each layout, normally a single one.
    """
    landed = spark.read.parquet(path)
    check_schema(name, landed.schema, SCHEMAS[name])
    files = landed.inputFiles()
    if len(files) > 1:
        parts = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 200))
        layouts = parts.mapInArrow(_layouts, "file string, layout string").groupBy("layout").agg(
            F.min("file").alias("file")).collect()
        for row in layouts if len(layouts) > 1 else []:
            check_schema(f"{name} ({row.file})", spark.read.parquet(unquote(row.file)).schema, SCHEMAS[name])


def parts_for(*frames: DataFrame) -> int:
    """Number of parts in which no task gets much more than ``PART_ROWS`` rows of any of ``frames``."""
    rows = max(frame.count() for frame in frames)
    return max(math.ceil(rows / PART_ROWS), frames[0].sparkSession.sparkContext.defaultParallelism)


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one extract as Parquet with its declared schema.

    Every part file must carry every declared column with the declared type;
    then the data is read with the declared schema, so extra columns are never
    scanned.
    """
    path = table_path(source_dir, name)
    check_files(spark, name, path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class InputTables:
    """Named access to the extracts in one folder, each read once per job."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.source_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)
