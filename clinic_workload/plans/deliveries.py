"""Replaying an extract as successive deliveries in its row order.

Kept tables are normally fed delivery by delivery. To build one from a
historical extract, or to rebuild it after a loss, the extract is cut into
``n`` deliveries of consecutive rows, in the order the rows were written:
files in path order, rows in file order (Parquet's ``_metadata.row_index``).
Only the total row count comes back to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_position(frame: DataFrame) -> DataFrame:
    """Adds ``_position``, the row's 0-based place in the extract's row order.

    ``frame`` must come straight from a file scan, so that its hidden
    ``_metadata`` column is available.
    """
    located = frame.select("*", F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias("_row"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (located.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")))
    # One row per input file; Spark broadcasts it when its measured size allows.
    return (located.join(offsets, "_file")
            .withColumn("_position", F.col("_offset") + F.col("_row"))
            .drop("_file", "_row", "_offset"))


def delivery_number(position, total: int, deliveries: int):
    return F.floor(position * F.lit(deliveries) / F.lit(max(total, 1))).cast("int")


def in_deliveries(frame: DataFrame, deliveries: int) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(number, rows)`` for ``deliveries`` consecutive slices of ``frame``."""
    positioned = with_position(frame)
    total = frame.count()
    numbered = positioned.withColumn("_delivery_no", delivery_number(F.col("_position"), total, deliveries))
    for number in range(deliveries):
        yield number, numbered.filter(F.col("_delivery_no") == number).drop("_position", "_delivery_no")
