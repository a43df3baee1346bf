"""Bootstrap of a mean over pairs whose members take part in several pairs.

Every member gets a random weight per resample, Poisson distributed with mean 1 and
derived from a hash of its id; a pair weighs the product of its members' weights. All
resamples come from one pass over the pairs, and the weights do not depend on the order
or the partitions of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 4000
#: Decimals of the result. The order of a sum of doubles changes only digits beyond them.
DECIMALS = 10
#: Resamples weighed at once; a batch of pairs takes about 25 bytes for each.
AT_ONCE = 50

_UP_TO = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def poisson_weights(keys: np.ndarray, resamples: np.ndarray) -> np.ndarray:
    """Weights of each 64-bit key in each resample."""
    x = keys.astype(np.uint64)[:, None] + (resamples.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_UP_TO, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53, side="right")


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, group = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_inverse=True)
        one, other, value = (batch.column(i).to_numpy() for i in (1, 2, 3))
        for first in range(0, RESAMPLES, AT_ONCE):
            numbers = np.arange(first, first + AT_ONCE)
            weights = poisson_weights(one, numbers) * poisson_weights(other, numbers)
            for i, name in enumerate(names):
                own = weights[group == i]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * AT_ONCE), pa.array(numbers), pa.array(own.sum(axis=0)),
                     pa.array((own * value[group == i, None]).sum(axis=0))], ["name", "resample", "weight", "total"])


def resampled_intervals(pairs: DataFrame, low: float = 0.025, high: float = 0.975) -> DataFrame:
    """``name, low, high``: quantiles of the weighted mean of ``difference`` per ``name``.

    ``pairs`` has ``name``, the two members' ids ``one`` and ``other``, and ``difference``.
    Resamples in which all pairs weigh nothing do not count.
    """
    hashed = pairs.select("name", F.xxhash64("one"), F.xxhash64("other"), "difference")
    means = (hashed.mapInArrow(_sums, "name string, resample long, weight long, total double")
             .groupBy("name", "resample").agg(F.sum("weight").alias("weight"), F.sum("total").alias("total"))
             .filter("weight > 0").withColumn("mean", F.col("total") / F.col("weight")))
    return means.groupBy("name").agg(F.round(F.percentile("mean", F.lit(low)), DECIMALS).alias("low"),
                                     F.round(F.percentile("mean", F.lit(high)), DECIMALS).alias("high"))
