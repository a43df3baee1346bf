"""Token counts of whole texts, without their token ids.

Texts are cut into pre-tokens: a run of letters or of other characters, each with the spaces
before it, or a line break. No piece of the vocabulary reaches from one pre-token into the
next, so a text has as many tokens as its pre-tokens together. Each distinct pre-token is
encoded once for the whole corpus, and its count is joined to the frequencies per document.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clinic_workload.llm.tables import stored

#: The superscript two counts as a mark, as vocabularies join it with marks.
PRE_TOKEN = re.compile(r" *[^\W\d_²]+| *(?:[^\w \n]|[\d_²])+|\n| +")
#: Pre-tokens a task counts together before it passes them on.
MEMORY_PRE_TOKENS = 500_000
#: The most frequent pre-tokens go to every task, at most so many and none longer than this;
#: all others are joined by a shuffle.
COMMON_PRE_TOKENS = 200_000
COMMON_CHARACTERS = 64

_ENCODERS: dict[int, SentencePieceProcessor] = {}


def pre_tokens(text: str | None) -> list[str]:
    """Pre-tokens in the order of the text, which gets the space that the encoder puts before it."""
    return PRE_TOKEN.findall(" " + text.replace("▁", " ")) if text else []


def encoder(model: bytes) -> SentencePieceProcessor:
    """The encoder of a model file's content, made once per process."""
    key = zlib.crc32(model)
    if key not in _ENCODERS:
        _ENCODERS[key] = SentencePieceProcessor(model_proto=model)
    return _ENCODERS[key]


def check_pieces(model: bytes) -> None:
    """Raises unless all pieces of the vocabulary stay within pre-tokens."""
    pieces = encoder(model)
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        special = pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i)
        if not special and not PRE_TOKEN.fullmatch(piece.replace("▁", " ")):
            raise ValueError(f"piece {i} of the vocabulary reaches across pre-tokens: {piece!r}")


def piece_counts(model: bytes, found: list[str]) -> list[int]:
    """Tokens of each pre-token. The line break before it keeps the encoder's own space apart."""
    pieces = encoder(model)
    alone = len(pieces.encode("\n"))
    return [len(ids) - alone for ids in pieces.encode([f"\n{p}" for p in found], num_threads=1)]


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(pre_tokens(text.as_py()))
            if len(counts) >= MEMORY_PRE_TOKENS:
                yield _table(counts)
                counts.clear()
    yield _table(counts)


def _table(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["pre_token", "occurrences"])


def counted_pre_tokens(documents: DataFrame, model: bytes) -> DataFrame:
    """``pre_token, occurrences, n_pieces`` of every distinct pre-token of the corpus."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = piece_counts(shared.value, batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.int64())],
                                             ["pre_token", "occurrences", "n_pieces"])

    return (documents.select("text").mapInArrow(_occurrences, "pre_token string, occurrences long")
            .groupBy("pre_token").agg(F.sum("occurrences").alias("occurrences"))
            .mapInArrow(count, "pre_token string, occurrences long, n_pieces long"))


def most_common(counted: DataFrame, size: int = COMMON_PRE_TOKENS) -> dict[str, int]:
    """Tokens of the most frequent pre-tokens, at most ``size`` of them.

    Takes all pre-tokens above a power of two, so whatever is left out has about a
    ``size``-th of all occurrences at most.
    """
    short = counted.filter(F.length("pre_token") <= COMMON_CHARACTERS)
    power = F.floor(F.log2("occurrences"))
    least, total = None, 0
    for row in short.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        total += row["count"]
        if total > size:
            break
        least = row["power"]
    if least is None:
        return {}
    return {row.pre_token: row.n_pieces for row in short.filter(power >= least).select("pre_token", "n_pieces").collect()}


def token_counts(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document, as the model's own encoder counts them.

    ``model_file`` is a sentencepiece model. No begin, end or other special token is
    counted, and the names of such tokens in a text are ordinary text. A null text is
    empty and has none. Every row gives one row, repeated rows and a null ``doc_id``
    included; other columns are ignored.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    check_pieces(model)
    counted = stored(counted_pre_tokens(documents, model), "pre-tokens")
    common = documents.sparkSession.sparkContext.broadcast(most_common(counted))
    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "text_key", "n_bytes", "n_tokens", "pre_token", "frequency"]

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document with its common pre-tokens' sum, and one for each other pre-token of it."""
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                data = text.encode()
                key, known = hashlib.blake2b(data, digest_size=12).digest(), 0
                for pre_token, frequency in Counter(pre_tokens(text)).items():
                    pieces = common.value.get(pre_token)
                    if pieces is None:
                        rows.append((i, key, 0, 0, pre_token, frequency))
                    else:
                        known += pieces * frequency
                rows.append((i, key, len(data), known, None, 0))
            owner, *rest = zip(*rows)
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), *[pa.array(x, k) for x, k in zip(rest, kinds)]], names)

    parts = stored(documents.select("doc_id", "text").mapInArrow(
        frequencies, f"doc_id {kind}, text_key binary, n_bytes long, n_tokens long, pre_token string, frequency long"),
        "pre-token-frequencies")
    others = parts.filter(F.col("pre_token").isNotNull()).join(counted, "pre_token").select(
        "doc_id", "text_key", F.lit(0).alias("n_bytes"), (F.col("frequency") * F.col("n_pieces")).alias("n_tokens"),
        F.lit(0).alias("rows"))
    whole = parts.filter(F.col("pre_token").isNull()).select(
        "doc_id", "text_key", "n_bytes", "n_tokens", F.lit(1).alias("rows"))
    # Equal rows fall into one group with equal shares of its sums.
    return (whole.unionByName(others).groupBy("doc_id", "text_key")
            .agg(*[F.sum(c).alias(c) for c in ("n_bytes", "n_tokens", "rows")])
            .select("doc_id", *[(F.col(c) / F.col("rows")).cast("long").alias(c) for c in ("n_bytes", "n_tokens")],
                    F.explode(F.sequence(F.lit(1), "rows")).alias("row")).drop("row"))
