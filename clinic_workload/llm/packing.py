"""Training sequences of fixed length, packed by the sum-of-squares rule.

Documents become token ids; only those longer than a sequence are cut. Each piece
goes where the squared counts of open sequences per remaining gap become smallest,
which keeps gaps of all sizes in supply and so fills sequences nearly to the end.
"""

from __future__ import annotations

import json
import math
import os
import string
import zlib
from collections import defaultdict
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinic_workload.llm.tables import stored, with_fields
from clinic_workload.llm.words import blocks, words_of

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
#: Pieces packed together. Groups are dealt by a hash, so they are alike and of about this size.
GROUP_PIECES = 100_000
#: Words whose ids a worker remembers; beyond it starts afresh.
MEMORY_WORDS = 3_000_000


class WordIds:
    """Token ids of words, each word encoded once.

    Holds for tokenizers that drop white space, split words into letters, digits and
    marks, and mark the end of each such part in the vocabulary.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition) | {"added_tokens": [], "normalizer": {
            "type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Lowercase"}]}}
        parts["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [
            {"type": "WhitespaceSplit"},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
        self.parts = Tokenizer.from_str(json.dumps(parts))
        suffix = parts["model"]["end_of_word_suffix"]
        vocabulary = self.parts.get_vocab()
        self.ends_part = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_part[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.clear()

    def clear(self) -> None:
        self.known, self.first, self.count = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids, self.used = np.empty(1 << 20, np.uint32), 0

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has.

        Words of letters, also once normalised, with marks behind them are known to have one or
        two parts, so they are encoded together and told apart by the ends of parts.
        """
        plain, parts, count = [], [], np.zeros(len(words), np.int64)
        other = []
        for i, word in enumerate(words):
            letters = word.rstrip(string.punctuation)
            if letters.isalpha() and (letters.isascii() or normalize("NFC", letters).lower().isalpha()):
                plain.append(i)
                parts.append(letters if letters == word else f"{letters} {word[len(letters):]}")
            else:
                other.append(i)
        ids = [np.array(self.parts.encode(" ".join(parts[i:i + 500])).ids, np.uint32)
               for i in range(0, len(parts), 500)]
        together = np.concatenate(ids) if ids else np.empty(0, np.uint32)
        ends = np.flatnonzero(self.ends_part[together]) + 1
        last = ends[np.cumsum([1 + (" " in p) for p in parts], dtype=np.int64) - 1]
        count[plain] = np.diff(last, prepend=0)
        apart = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)]
        count[other] = [len(e) for e in apart]
        flat = np.empty(count.sum(), np.uint32)
        is_plain = np.zeros(len(words), dtype=bool)
        is_plain[plain] = True
        is_plain = np.repeat(is_plain, count)
        flat[is_plain] = together
        flat[~is_plain] = [i for e in apart for i in e]
        return flat, count

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        flat, count = self._encoded(words)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.empty_like(self.ids)))
        self.ids[self.used:self.used + len(flat)] = flat
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.first = np.insert(self.first, at, self.used + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.used += len(flat)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with the end token, and where each text starts."""
        words = words_of(column, lower=False)
        distinct, place, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > MEMORY_WORDS:
            self.clear()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), dtype=bool)
        old = at < len(self.known)
        new[old] = self.known[at[old]] != distinct[old]
        if new.any():
            data = words.data.tobytes()
            spans = zip(words.starts[place[new]].tolist(), words.ends[place[new]].tolist())
            self._learn(distinct[new], [data[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.known, distinct)
        first, count = self.first[at][inverse], self.count[at][inverse]
        rows = len(words.bounds) - 1
        sizes = np.zeros(len(count) + 1, np.int64)
        np.cumsum(count, out=sizes[1:])
        starts = sizes[words.bounds] + np.arange(rows + 1)
        target = np.arange(sizes[-1]) + np.repeat(words.rows(), count)
        ids = np.full(starts[-1], END_TOKEN, np.uint32)
        ids[target] = self.ids[np.arange(sizes[-1]) + np.repeat(first - sizes[:-1], count)]
        return ids, starts


_ENCODERS: dict[int, WordIds] = {}


def token_pieces(documents: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``length`` tokens: ``doc_id, piece, start, length, ids_crc32``.

    A null text counts as empty and gives one piece with the end token alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    key = zlib.crc32(shared.value.encode())
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _ENCODERS:
            _ENCODERS[key] = WordIds(shared.value)
        for batch in batches:
            for block in blocks(batch, "text"):
                ids, starts = _ENCODERS[key].encode(block.column(1))
                data, rows = memoryview(ids.astype("<u4").view(np.uint8)), []
                for i, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                    rows += [(i, n, at - a, min(length, b - at), zlib.crc32(data[4 * at:4 * min(b, at + length)]))
                             for n, at in enumerate(range(a, b, length))]
                owner, *rest = np.array(rows, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [block.column(0).take(pa.array(owner)), pa.array(rest[0].astype(np.int32)),
                     *[pa.array(x) for x in rest[1:]]], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def sum_of_squares(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there; larger pieces are placed first."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    open_at: dict[int, list[int]] = defaultdict(list)
    sequence, offset, used = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        own = counts[size:capacity]
        change = counts[:capacity - size] - own + 1
        if size < capacity:
            change[0] = -own[0]
            change[own == 0] = capacity * len(sizes)
            best = int(np.argmin(change))
        if size < capacity and change[best] <= counts[capacity - size]:
            gap = size + best
            number = open_at[gap].pop()
            counts[gap] -= 1
        else:
            gap, number = capacity, used
            used += 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            open_at[gap - size].append(number)
            counts[gap - size] += 1
    return sequence, offset


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    Pieces are dealt into groups of about ``group_pieces`` by a hash and packed per
    group, so no task grows with the input; a group leaves at most a few sequences
    partly filled.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "token-pieces")
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    schema = with_fields(pieces.schema, "sequence_id long, offset long")

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = sum_of_squares(group["length"].to_numpy(), capacity)
        return group.drop(columns="_group").assign(
            sequence_id=sequence * groups + group["_group"].to_numpy(), offset=offset)

    return (pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .groupBy("_group").applyInPandas(pack, schema))


def packed_documents(documents: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """All documents as pieces, each with its training sequence and place there."""
    return packed(token_pieces(documents, tokenizer_file, length), length)
