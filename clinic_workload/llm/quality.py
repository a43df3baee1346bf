"""Quality scores of documents: kernel ridge regression on text statistics.

Random Fourier features turn the statistics of a text into coordinates whose inner
products approximate a Gaussian kernel. The ridge weights solve the normal
equations, which are sums over rows and so add up from partitions. Isotonic
regression then turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinic_workload.llm.tables import stored
from clinic_workload.llm.words import blocks, text_bytes, words_of

FEATURES = 256
RIDGE = 1e-3
#: Labelled rows that the model learns from at most; more are thinned out by a hash of their id.
MAX_TRAINING_ROWS = 1_000_000
_PARTS = 8

_KINDS = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": [32], "line": [10],
    "stop": [46, 63], "comma": [44, 59, 58], "exclaim": [33], "bar": [124], "symbol": [35, 36, 37, 38, 42, 64, 94, 126],
    "quote": [34, 39, 40, 41], "markup": [60, 62, 91, 93, 123, 125, 61, 47, 92, 95], "wide": range(128, 256),
}
_KIND = np.full(256, len(_KINDS), dtype=np.uint8)
for _i, _bytes in enumerate(_KINDS.values()):
    _KIND[list(_bytes)] = _i


def statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text: shares of byte kinds, word lengths, repetition, length."""
    data, ends = text_bytes(column)
    rows, sizes = len(column), np.diff(ends)
    kinds = len(_KINDS) + 1
    owner = np.repeat(np.arange(rows), sizes)
    shares = np.bincount(owner * kinds + _KIND[data], minlength=rows * kinds).reshape(rows, kinds)
    shares = np.sqrt(shares / np.maximum(sizes, 1)[:, None])
    words = words_of(column)
    counts, at = np.diff(words.bounds), words.rows()
    lengths = (words.ends - words.starts).astype(np.float64)
    mean = np.bincount(at, lengths, rows) / np.maximum(counts, 1)
    spread = np.sqrt(np.maximum(np.bincount(at, lengths ** 2, rows) / np.maximum(counts, 1) - mean ** 2, 0))
    order = np.lexsort((words.hashes, at))
    h, r = words.hashes[order], at[order]
    fresh = np.ones(len(h), dtype=bool)
    fresh[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
    distinct = np.bincount(r[fresh], minlength=rows) / np.sqrt(np.maximum(counts, 1))
    return np.column_stack((shares, mean, spread, np.log1p(distinct), np.log1p(counts), np.log1p(sizes)))


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` of every document; a null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                stats = statistics(block.column(1))
                yield pa.RecordBatch.from_arrays(
                    [block.column(0), pa.array(list(stats), pa.list_(pa.float64()))], ["doc_id", "stats"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, stats array<double>")


class QualityModel:
    """Scaling, Fourier features, ridge weights and calibration steps."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, features: int = FEATURES, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.frequencies = rng.normal(size=(len(mean), features)) / np.sqrt(len(mean))
        self.phases = rng.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.raw, self.level = np.array([0.0]), np.array([0.5])

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack((waves, np.ones(len(stats))))

    def calibrate(self, raw: np.ndarray, good: np.ndarray, total: np.ndarray) -> None:
        """Isotonic regression by pooling neighbours out of order; ``raw`` ascends."""
        pools: list[list[float]] = []
        for x, g, n in zip(raw, good, total):
            pools.append([x, x, g, n])
            while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
                _, last, g, n = pools.pop()
                pools[-1][1] = last
                pools[-1][2] += g
                pools[-1][3] += n
        if pools:
            self.raw = np.array([x for p in pools for x in p[:2]])
            self.level = np.repeat([p[2] / p[3] for p in pools], 2)

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated scores; between two pools they rise evenly."""
        return np.interp(self.features(stats) @ self.weights, self.raw, self.level)


def _rows(batch: pd.DataFrame) -> np.ndarray:
    return np.stack(batch["stats"].to_numpy())


def fit_quality(labelled: DataFrame, features: int = FEATURES, ridge: float = RIDGE,
                max_rows: int = MAX_TRAINING_ROWS) -> QualityModel | None:
    """A model from rows of ``doc_id``, ``stats`` and ``quality`` (0 or 1); None if there are none."""
    total = labelled.count()
    if not total:
        return None
    if total > max_rows:
        share = max_rows / total
        labelled = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    labelled = stored(labelled.repartition(_PARTS), "quality-training")

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = None
        for batch in batches:
            if len(batch):
                x = _rows(batch)
                own = np.concatenate(([len(x)], x.sum(axis=0), (x ** 2).sum(axis=0)))
                sums = own if sums is None else sums + own
        if sums is not None:
            yield pd.DataFrame({"sums": [sums.tolist()]})

    sums = sum(np.array(r.sums) for r in labelled.mapInPandas(moments, "sums array<double>").collect())
    n, half = sums[0], len(sums) // 2
    mean = sums[1:half + 1] / n
    model = QualityModel(mean, np.sqrt(np.maximum(sums[half + 1:] / n - mean ** 2, 1e-6)), features)

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, right = np.zeros((features + 1,) * 2), np.zeros(features + 1)
        for batch in batches:
            if len(batch):
                x = model.features(_rows(batch))
                left += x.T @ x
                right += x.T @ batch["quality"].to_numpy(np.float64)
        yield pd.DataFrame({"sums": [np.vstack((left, right)).tobytes()]})

    both = sum(np.frombuffer(r.sums) for r in labelled.mapInPandas(equations, "sums binary").collect())
    both = both.reshape(features + 2, features + 1)
    model.weights = np.linalg.solve(both[:-1] + ridge * n * np.eye(features + 1) / features, both[-1])

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                raw = np.round(model.features(_rows(batch)) @ model.weights, 3)
                yield pd.DataFrame({"raw": raw, "quality": batch["quality"].to_numpy(np.int64)})

    steps = (labelled.mapInPandas(binned, "raw double, quality long").groupBy("raw")
             .agg(F.sum("quality").alias("good"), F.count("*").alias("total")).orderBy("raw").toPandas())
    model.calibrate(steps["raw"].to_numpy(), steps["good"].to_numpy(), steps["total"].to_numpy())
    return model


def quality_scores(documents: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document.

    Learns from labelled documents where ``training``, a condition on ``doc_id``,
    holds; labels other than 0 and 1 are ignored. Empty and null texts are scored
    by the statistics of an empty text. Without any label every score is 0.5.
    """
    stats = stored(text_statistics(documents), "text-statistics")
    wanted = labels.filter(training & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    model = fit_quality(stats.join(wanted, "doc_id"))
    if model is None:
        return stats.select("doc_id", F.lit(0.5).alias("score"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(_rows(batch))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return stats.mapInPandas(score, f"doc_id {kind}, score double")
