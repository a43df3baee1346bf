"""Writing report tables and keeping tables current.

Three ways a result is kept:

* :func:`replace_table` — the whole table is replaced on every run.
* :func:`replace_partition` — one named partition is replaced, also by an empty
  result, so a monthly run rewrites its own month and nothing else.
* :class:`MergeLog` — a keyed table updated by deliveries. Every delivery is
  written as its own partition ``_delivery=<n>``; writing delivery *n* again
  replaces exactly that partition, so a rerun after a stop changes nothing.
  Reading takes the newest version of every key. Now and then the newest versions
  are stored together, so that reading never goes through all deliveries again.

All paths come from the caller; nothing here removes a path it did not write
in the same call.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DELIVERY = "_delivery"


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share for kept tables and stream progress.

    Taken from the session: ``spark.checkpoint.dir`` or the context's checkpoint
    folder. A local session without one gets a temporary folder; a cluster must name
    one that all its machines reach.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach "
                               "before writing kept tables")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clinic-workload-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


# Bumped whenever the layout of a kept table changes, so a new layout never
# reads or merges into files written by an older one.
LAYOUT_VERSION = 6


def kept_folder(spark: SparkSession, name: str, *identity: str) -> str:
    """Default folder of a kept table inside the shared checkpoint folder.

    ``identity`` (usually the input folder) is hashed into the name, so
    tables kept for different inputs never share files.
    """
    digest = hashlib.sha1("|".join((str(LAYOUT_VERSION),) + identity).encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/clinic_workload/{name}-{digest}"


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the table at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_partition(df: DataFrame, path: str, **partition) -> None:
    """Write ``df`` as the partition of ``path`` named by column values, such as
    ``month="2024-10"``, replacing what that partition held even if ``df`` is empty."""
    folder = "/".join([path.rstrip("/"), *[f"{column}={value}" for column, value in partition.items()]])
    replace_table(df.drop(*partition), folder)


class Progress:
    """A small record of how far a job came; ``None`` until something is recorded.

    It is written after the work it stands for. If a stop loses it, the job
    starts over, which rewrites the same rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> str | None:
        try:
            row = self.spark.read.schema("state string").parquet(self.path).first()
        except AnalysisException:
            return None
        return row.state if row else None

    def record(self, state: str) -> None:
        replace_table(self.spark.createDataFrame([(state,)], "state string"), self.path)


def computed_once(frame: DataFrame) -> DataFrame:
    """``frame`` stored in the shared checkpoint folder, for work that reads it many times."""
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()


def read_kept(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("parquet").load(path)


def with_keys_of(frame: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``frame`` whose ``keys`` occur in ``wanted`` (NULL matches NULL)."""
    distinct = wanted.select(*[F.col(k).alias(f"_want_{k}") for k in keys]).distinct()
    match = [frame[k].eqNullSafe(distinct[f"_want_{k}"]) for k in keys]
    return frame.join(distinct, reduce(lambda a, b: a & b, match), "left_semi")


class MergeLog:
    """A keyed table built from numbered deliveries; newest version of a key wins.

    ``merge(rows, n)`` stores delivery ``n`` idempotently; ``read()`` returns
    one row per key, taken from the highest-numbered delivery holding it.
    Within one delivery, rows equal in the key must be equal (any one is
    kept). Rows with ``deleted`` set to true in the newest delivery of their
    key remove it.

    Once more than ``compact_every`` deliveries have come since the last time, all but the latest are
    compacted: one row per key, beside the table in one of two folders that take turns. The
    deliveries themselves stay, and count again as soon as an earlier one is replaced.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 deleted: str | None = None, compact_every: int = 32):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.deleted = deleted
        self.compact_every = compact_every
        self._state = Progress(spark, f"{path}-compacted/state")

    def _compacted(self) -> tuple[int, int]:
        """The last delivery that is compacted (-1 without any), and the folder's number."""
        through, side = (self._state.read() or "-1 0").split()
        return int(through), int(side)

    def merge(self, rows: DataFrame, delivery: int) -> None:
        through, side = self._compacted()
        if delivery <= through:
            through = -1
            self._state.record(f"{through} {side}")
        replace_partition(rows, self.path, **{DELIVERY: int(delivery)})
        if delivery - through > self.compact_every:
            newest = self._newest(self._stored(before=delivery))
            replace_table(newest, f"{self.path}-compacted/{1 - side}")
            self._state.record(f"{delivery - 1} {1 - side}")

    def _stored(self, before: int | None = None) -> DataFrame:
        """Rows of all deliveries numbered below ``before``, from the compacted ones only the newest."""
        rows = read_kept(self.spark, self.path)
        if before is not None:
            rows = rows.filter(F.col(DELIVERY) < before)
        through, side = self._compacted()
        if through < 0 or before is not None and through >= before:
            return rows
        return rows.filter(F.col(DELIVERY) > through).unionByName(
            read_kept(self.spark, f"{self.path}-compacted/{side}"))

    def _newest(self, stored: DataFrame) -> DataFrame:
        newest = Window.partitionBy(*[F.col(k) for k in self.keys]).orderBy(F.col(DELIVERY).desc())
        latest = stored.withColumn("_rank", F.row_number().over(newest)).filter(F.col("_rank") == 1).drop("_rank")
        return latest.filter(~F.coalesce(F.col(self.deleted), F.lit(False))) if self.deleted else latest

    def read(self, before: int | None = None, only: DataFrame | None = None,
             on: Sequence[str] | None = None) -> DataFrame:
        """Newest row per key; ``before`` ignores deliveries numbered ``before``
        or later; ``only`` keeps the keys present in that frame, matched on
        ``on`` (the table's keys or a subset of them). The restriction is
        applied before picking the newest rows, so only those keys are sorted."""
        stored = self._stored(before)
        if only is not None:
            stored = with_keys_of(stored, only, list(on or self.keys))
        return self._newest(stored).drop(DELIVERY, *([self.deleted] if self.deleted else []))
