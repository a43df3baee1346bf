"""Language identification by rank-order profiles of n-grams.

A profile lists a language's most frequent n-grams (one to three bytes, within
words and with their edges) by rank. A text gets the language whose profile is
nearest to the text's own list, by the sum of how far each n-gram is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinic_workload.llm.tables import with_fields
from clinic_workload.llm.words import blocks, text_bytes

#: n-grams in a profile, and in a text's own list.
PROFILE_SIZE = 400
UNKNOWN = "und"

_LETTERS = np.full(256, 0x20, dtype=np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def grams(data: np.ndarray) -> np.ndarray:
    """Codes of all n-grams of lower-cased bytes; only their ends may be spaces."""
    b = np.concatenate(([0x20], _LETTERS[data], [0x20])).astype(np.uint32)
    letter = b != 0x20
    two = b[:-1] << 8 | b[1:]
    three = two[:-1] << 8 | b[2:]
    return np.concatenate((b[letter], two[letter[:-1] | letter[1:]], three[letter[1:-1]]))


def counted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = np.sort(codes)
    first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1]))) if len(codes) else np.empty(0, int)
    return codes[first], np.diff(np.append(first, len(codes)))


def ranked(codes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes, most frequent first, ties to the smaller code."""
    codes, counts = counted(codes)
    order = np.argsort(counts.astype(np.int64) * -(1 << 32) + codes, kind="stable")
    return codes[order[:size]]


class Profiles:
    """Ranks of n-grams in every language's profile."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int = PROFILE_SIZE):
        self.size = size
        self.languages = sorted({lang for lang, _, _ in rows})
        self.codes = np.array(sorted({code for _, code, _ in rows}), dtype=np.uint32)
        self.ranks = np.full((len(self.codes) + 1, len(self.languages)), size, dtype=np.int32)
        for lang, code, rank in rows:
            self.ranks[np.searchsorted(self.codes, code), self.languages.index(lang)] = rank

    def nearest(self, data: np.ndarray) -> tuple[str, float]:
        """The language nearest to lower-cased bytes, and how near it is (0 to 1)."""
        own = ranked(grams(data), self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.codes, own)
        at[self.codes[np.minimum(at, len(self.codes) - 1)] != own] = len(self.codes)
        places = self.ranks[at]
        away = np.abs(places - np.arange(len(own), dtype=np.int32)[:, None])
        away[places == self.size] = self.size
        away = away.sum(axis=0)
        best = int(np.argmin(away))
        return self.languages[best], 1.0 - float(away[best]) / (self.size * len(own))


def language_profiles(documents: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of every language named in ``lang``, from the whole texts of all rows.

    Rows without a language or text teach nothing. The driver gets ``size`` rows a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                data, ends = text_bytes(block.column(0))
                languages = block.column(1).dictionary_encode()
                numbers = languages.indices.to_numpy(zero_copy_only=False)
                for i, lang in enumerate(languages.dictionary.to_pylist()):
                    texts = [x for j in np.flatnonzero(numbers == i)
                             for x in (data[ends[j]:ends[j + 1]], np.array([0x20], np.uint8))]
                    codes, counts = counted(grams(np.concatenate(texts)))
                    yield pa.record_batch({"lang": pa.array([lang] * len(codes), pa.string()),
                                           "code": codes.astype(np.int64), "n": counts.astype(np.int64)})

    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    rows = (documents.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
            .select(F.lower("text").alias("text"), "lang")
            .mapInArrow(count, "lang string, code long, n long")
            .groupBy("lang", "code").agg(F.sum("n").alias("n"))
            .withColumn("place", F.row_number().over(by_rank)).filter(F.col("place") <= size)
            .select("lang", "code", F.col("place") - 1).collect())
    return Profiles([tuple(r) for r in rows], size)


def identify_language(documents: DataFrame, training: Column, size: int = PROFILE_SIZE) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score``, learned from rows where ``training`` holds.

    A text that is null or has no letter gets ``und`` and 0. All other columns are
    kept; own columns of the two names are replaced.
    """
    profiles = language_profiles(documents.filter(training), size)
    shared = documents.sparkSession.sparkContext.broadcast(profiles)
    documents = documents.drop("lang_pred", "lang_score")
    columns = documents.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "_lower"):
                data, ends = text_bytes(block.column(len(columns)))
                lettered = block.column(len(columns) + 1).to_pylist()
                found = [shared.value.nearest(data[ends[i]:ends[i + 1]]) if lettered[i] else (UNKNOWN, 0.0)
                         for i in range(block.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [*block.columns[:len(columns)], pa.array([x[0] for x in found], pa.string()),
                     pa.array([x[1] for x in found], pa.float64())], [*columns, "lang_pred", "lang_score"])

    schema = with_fields(documents.schema, "lang_pred string, lang_score double")
    return (documents.withColumn("_lower", F.lower("text"))
            .withColumn("_lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
            .mapInArrow(predict, schema))
