"""Shared plumbing for the incremental (Structured Streaming) jobs.

Every stream reads Parquet files that land in a folder (a glob such as
``<folder>/activity_log*.parquet`` picks the deliveries of one extract), keeps
its progress in a checkpoint, and writes through ``foreachBatch`` into a
:class:`~clinic_workload.sources.sinks.MergeLog` whose delivery number is the
micro-batch id. Spark replays an unfinished batch with the same id and the
same rows, and writing delivery *n* again replaces exactly what it wrote, so
a restart after a stop neither loses nor double counts rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_workload.sources.schemas import SCHEMAS
from clinic_workload.sources.sinks import kept_folder
from clinic_workload.sources.tables import check_files


def landing_glob(source_dir: str, table: str) -> str:
    """Files of one extract in a landing folder: ``<table>*.parquet``."""
    return f"{source_dir.rstrip('/')}/{table}*.parquet"


def stream_home(spark: SparkSession, name: str, landing: str, output_dir: str | None = None,
                **settings) -> str:
    """Folder for a stream's checkpoint and kept tables.

    Defaults to the shared ``spark.checkpoint.dir``, one folder per job and
    landing location, so two sources never share progress. ``settings`` are the
    parameters that shape the result; each set of values has its own subfolder.
    """
    base = output_dir.rstrip("/") if output_dir else kept_folder(spark, f"streams/{name}", landing)
    return "/".join([base, *[f"{key}-{value}" for key, value in settings.items()]])


def read_stream(spark: SparkSession, table: str, landing: str, files_per_batch: int | None = None,
                with_position: bool = False) -> DataFrame:
    """Streaming read of an extract's deliveries with its declared schema.

    Deliveries already landed are checked like batch inputs: a missing
    column or a column of another type stops the job before it starts.
    """
    try:
        check_files(spark, table, landing)
    except AnalysisException:
        pass  # nothing has landed yet
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    frame = reader.parquet(landing)
    if with_position:
        frame = frame.select("*", F.col("_metadata.file_path").alias("_file"),
                             F.col("_metadata.row_index").alias("_row"))
    return frame


def run_until_caught_up(frame: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> None:
    """Process everything that has landed, then stop (``availableNow``).

    A scheduler calls this on every delivery; a long-running deployment
    swaps the trigger for a processing-time one with the same checkpoint.
    """
    query = (frame.writeStream.outputMode(output_mode)
             .foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
