"""Choosing documents that resemble a target corpus, by importance resampling.

Every run of consecutive words is a feature, hashed into a fixed number of buckets. A
bucket's gain is the log ratio of its share in the target texts to that in the documents;
a document's weight is the mean gain of its features. Random numbers derived from the ids
turn the highest scores into a draw without replacement, in proportion to the weights.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinic_workload.llm.tables import stored

#: Lower-cases A-Z and blanks all ASCII characters but letters and digits. Bytes of other
#: characters stay, so the table works on UTF-8 as it is.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Draw:
    """Settings of a draw: longest runs of words, hash buckets, and what is drawn."""

    words: int = 1
    buckets: int = 10_000
    least_words: int = 20
    percent: int = 10
    seed: int = 2024


def features(text: str | None, longest: int) -> tuple[Counter[int], int]:
    """How often each feature's CRC-32 occurs in a text, and the text's words.

    The CRC-32 of a run of words is that of the run without its last word, continued
    by a space and that word.
    """
    words = (text or "").encode().translate(WORD_BYTES).split()
    values = list(map(crc32, words))
    counts = Counter(values)
    for length in range(1, min(longest, len(words))):
        values = list(map(crc32, (b" " + word for word in words[length:]), values))
        counts.update(values)
    return counts, len(words)


def bucket_totals(texts: DataFrame, draw: Draw) -> np.ndarray:
    """Features of all rows of ``texts`` per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(draw.buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts, _ = features(text.as_py(), draw.words)
                np.add.at(totals, np.fromiter(counts.keys(), np.int64, len(counts)) % draw.buckets,
                          np.fromiter(counts.values(), np.int64, len(counts)))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "total"])

    found = texts.select("text").mapInArrow(count, "bucket long, total long").groupBy("bucket").agg(F.sum("total"))
    totals = np.zeros(draw.buckets, np.int64)
    for bucket, total in found.collect():  # at most one row per bucket
        totals[bucket] = total
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in the target to that in the documents."""
    all_documents, all_target, n = int(documents.sum()), int(target.sum()), len(documents)
    return [math.floor(1000 * math.log((t + 1) * (all_documents + n) / ((s + 1) * (all_target + n))))
            for s, t in zip(documents.tolist(), target.tolist())]


def random_part(doc_id: object, seed: int) -> int:
    """A Gumbel-distributed number in thousandths, always the same for one id."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(documents: DataFrame, gains: list[int], draw: Draw) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                counts, n_words = features(text.as_py(), draw.words)
                total = sum(counts.values())
                weight = sum(shared.value[f % draw.buckets] * n for f, n in counts.items()) // max(total, 1)
                rows.append((n_words, total, weight, weight + random_part(doc_id.as_py(), draw.seed)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    return documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_words long, n_features long, weight long, score long")


def ranked(scores: DataFrame, draw: Draw) -> DataFrame:
    """``scores`` with ``rank``: 1, 2, 3 and so on for the drawn documents, null for the others.

    Scores are whole numbers in a range of some ten thousand, whatever the size of the
    corpus. Their histogram gives the number of documents above each score, so ranks
    follow within each score and no task sorts all documents.
    """
    may_be_drawn = F.col("n_words") >= draw.least_words
    above = F.coalesce(F.sum("count").over(
        Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = stored(scores.filter(may_be_drawn).groupBy("score").count().withColumn("above", above), "score-levels")
    places = (levels.agg(F.sum("count")).first()[0] or 0) * draw.percent // 100
    lowest = levels.filter(F.col("above") < places).agg(F.min("score")).first()[0]
    if lowest is None:
        return scores.withColumn("rank", F.lit(None).cast("long"))
    near = may_be_drawn & (F.col("score") >= lowest)
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    drawn = (scores.filter(near).join(levels.drop("count"), "score").withColumn("rank", place)
             .withColumn("rank", F.when(F.col("rank") <= places, F.col("rank")))
             .select(*scores.columns, "rank"))
    return drawn.unionByName(scores.filter(~near).withColumn("rank", F.lit(None).cast("long")))


def resampled(documents: DataFrame, target: DataFrame, draw: Draw = Draw()) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every document.

    ``documents`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are
    ignored. ``rank`` is null for documents that are not drawn. Of all documents with
    ``least_words`` words, ``percent`` per cent are drawn, rounded down. A null text has no
    words and weight 0. Repeated rows each take part; a null ``doc_id`` draws the random
    number of the text ``None``. Without documents the result is empty, and with an empty
    target all texts are judged by how common their features are.
    """
    gains = bucket_gains(bucket_totals(documents, draw), bucket_totals(target, draw))
    return ranked(stored(scored(documents, gains, draw), "resampling-scores"), draw)
