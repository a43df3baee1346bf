"""Log probabilities of texts by a trigram model of the whole corpus.

Counts cover every training document, so the model grows with the corpus and no
task could hold it. Documents are therefore scored chunk by chunk: each chunk asks for
the counts of just the n-grams it holds. Equal n-grams of all chunks meet in one
bucket, are added up there, and the totals go back. From these each chunk builds its part of
the model as a compact trie and scores its own documents.

Questions and answers travel as packed arrays in ascending order of n-gram hashes, so that
an answer needs no keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_workload.llm.elias_fano import TrieLevel
from clinic_workload.llm.tables import stored
from clinic_workload.llm.words import blocks, mix, words_of

#: Text scored together.
CHUNK_BYTES = 12 << 20
#: Weight of the distribution behind one word less in every context, in observations.
PRIOR = 50.0
#: Hash of the token that ends a text, and stands before its first word.
END = np.uint64(0xE4D0F7E87)


def _packed(values: np.ndarray) -> bytes:
    """Numbers by byte planes, compressed: the planes of high bytes nearly vanish."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _gaps(keys: np.ndarray) -> np.ndarray:
    """Differences of ascending hashes, by their upper 52 bits: these tell billions of n-grams apart."""
    return np.diff(keys >> np.uint64(12), prepend=np.uint64(0))


def _unpacked(data: bytes, count: int) -> np.ndarray:
    raw = pa.decompress(data, decompressed_size=8 * count, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, count).T).view("<u8").ravel()


def chunks(documents: DataFrame) -> DataFrame:
    """``chunk, documents``: compressed runs of ``doc_id, text, training`` of bounded size."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("training", pa.bool_())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, kept = TaskContext.get().partitionId() << 32, 0, []

        def finished() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for part in kept:
                    out.write_batch(part)
            return pa.record_batch({"chunk": pa.array([number], pa.int64()),
                                    "documents": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

        for batch in batches:
            for block in blocks(batch, "text"):
                kept.append(pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(block.columns, schema)],
                                                       schema=schema))
                size += block.nbytes
                if size >= CHUNK_BYTES:
                    yield finished()
                    number, size, kept = number + 1, 0, []
        if kept:
            yield finished()

    return documents.select("doc_id", "text", "training").mapInArrow(cut, "chunk long, documents binary")


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, a place of each, and the number of the one at every place."""
    order = np.argsort(hashes).astype(np.int32)
    hashes = hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    number = np.empty(len(hashes), np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    return hashes[new], order[new], number


class Tokens:
    """All tokens of a chunk, and its distinct words, pairs and triples in order of their hashes.

    ``inner`` has the places of tokens that are not the first of their text; only these end a triple.
    """

    def __init__(self, data: bytes):
        hashes, sizes, ids, training = [], [], [], []
        with pa.ipc.open_stream(data) as stream:
            for batch in stream:
                words = words_of(batch.column(1))
                counts = np.diff(words.bounds)
                own = np.full(len(words.hashes) + len(counts), END)
                own[np.arange(len(words.hashes)) + words.rows()] = words.hashes
                hashes.append(own)
                sizes.append(counts + 1)
                ids += batch.column(0).to_pylist()
                training.append(batch.column(2).to_numpy(zero_copy_only=False))
        self.ids, self.sizes, training = ids, np.concatenate(sizes), np.concatenate(training)
        hashes = np.concatenate(hashes)
        self.training = np.repeat(training.astype(bool), self.sizes)
        self.words, word = np.unique(hashes, return_inverse=True)
        self.word = word.astype(np.int32)
        del word
        self.context = np.concatenate((self.word[-1:], self.word[:-1]))
        ends = mix(np.concatenate(([END], hashes[:-1])) * np.uint64(3) + hashes)
        self.pairs, self.example, self.pair = _distinct(ends)
        first = np.zeros(len(hashes), dtype=bool)
        first[np.cumsum(self.sizes) - self.sizes] = True
        self.inner = np.flatnonzero(~first).astype(np.int32)
        ends = mix(ends[self.inner - 1] * np.uint64(3) + hashes[self.inner])
        del hashes, first
        self.triples, example, self.triple = _distinct(ends)
        self.triple_example = self.inner[example]

    def levels(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each level's number, its n-grams, and those that end at training tokens."""
        yield 1, self.words, self.word[self.training]
        yield 2, self.pairs, self.pair[self.training]
        yield 3, self.triples, self.triple[self.training[self.inner]]


def corpus_counts(parts: DataFrame, buckets: int) -> DataFrame:
    """Totals over all chunks for the n-grams of each chunk.

    Rows are ``chunk, level, bucket, size, counts``. Rows with chunk -1 hold a bucket's number
    of training tokens in ``size`` and of distinct ones in ``level``.
    """
    bits = np.uint64(64 - (buckets - 1).bit_length())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = Tokens(data.as_buffer())
                for level, keys, at in tokens.levels():
                    if not len(keys):
                        continue
                    counts = np.bincount(at, minlength=len(keys))
                    bucket = (keys >> bits).astype(np.int64) if buckets > 1 else np.zeros(len(keys), np.int64)
                    bounds = np.searchsorted(bucket, np.arange(buckets + 1))
                    rows = [(chunk, level, b, int(y - x), _packed(_gaps(keys[x:y])), _packed(counts[x:y]))
                            for b, (x, y) in enumerate(zip(bounds[:-1], bounds[1:])) if y > x]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                     ["chunk", "level", "bucket", "size", "keys", "counts"])
                del tokens, keys, at, counts, bucket, rows

    def answer(table: pa.Table) -> pa.Table:
        sizes = table.column("size").to_pylist()
        keys = np.concatenate([np.cumsum(_unpacked(k.as_buffer(), n)) for k, n in zip(table.column("keys"), sizes)])
        counts = np.concatenate([_unpacked(c.as_buffer(), n) for c, n in zip(table.column("counts"), sizes)])
        at = np.unique(keys, return_inverse=True)[1]
        totals = np.bincount(at, counts).astype(np.int64)
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        first = table.column("level")[0].as_py() == 1
        answers = [_packed(totals[at[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.table({
            "chunk": pa.array(table.column("chunk").to_pylist() + [-1] * first, pa.int64()),
            "level": pa.array(table.column("level").to_pylist() + [int((totals > 0).sum())] * first, pa.int64()),
            "bucket": pa.array(table.column("bucket").to_pylist() + [0] * first, pa.int64()),
            "size": pa.array(sizes + [int(totals.sum())] * first, pa.int64()),
            "counts": pa.array(answers + [b""] * first, pa.binary())})

    asked = parts.mapInArrow(ask, "chunk long, level long, bucket long, size long, keys binary, counts binary")
    return asked.groupBy("level", "bucket").applyInArrow(
        answer, "chunk long, level long, bucket long, size long, counts binary")


def _backed_off(counts: np.ndarray, contexts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Log chances of n-grams from their counts, their contexts' counts and the chances behind one word less."""
    return np.log10((counts + PRIOR * 10 ** shorter) / (contexts + PRIOR))


def _scores(tokens: Tokens, words: np.ndarray, pairs: np.ndarray, triples: np.ndarray, total: int,
            distinct: int) -> list[np.ndarray]:
    """Tokens, known tokens, base score and model score of each document of a chunk."""
    chance = np.log10((words + 0.5) / (total + 0.5 * (distinct + 1)))
    context, word = tokens.context[tokens.example], tokens.word[tokens.example]
    seen = pairs > 0
    level = TrieLevel(context[seen], word[seen],
                      _backed_off(pairs[seen], words[context[seen]], chance[word[seen]]), len(words))
    place, behind_one = level.find(context, word)
    behind_one = np.where(place >= 0, behind_one, np.log10(PRIOR / (words[context] + PRIOR)) + chance[word])

    context, shorter = tokens.pair[tokens.triple_example - 1], behind_one[tokens.pair[tokens.triple_example]]
    word = tokens.word[tokens.triple_example]
    seen = triples > 0
    level = TrieLevel(place[context[seen]], word[seen],
                      _backed_off(triples[seen], pairs[context[seen]], shorter[seen]), len(words))
    found, behind_two = level.find(place[context], word)
    behind_two = np.where(found >= 0, behind_two, np.log10(PRIOR / (pairs[context] + PRIOR)) + shorter)

    own = behind_one[tokens.pair]
    own[tokens.inner] = behind_two[tokens.triple]
    starts = np.cumsum(tokens.sizes) - tokens.sizes
    return [tokens.sizes, np.add.reduceat((words[tokens.word] > 0).astype(np.int64), starts),
            np.add.reduceat(chance[tokens.word], starts), np.add.reduceat(own, starts)]


def model_scores(documents: DataFrame) -> DataFrame:
    """Scores of ``doc_id, text, training``: ``n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are words between white space, A-Z lower-cased, and one end per text. The
    model learns from rows where ``training`` is true. ``base_score`` adds up the log10 chances of
    the words alone, ``score`` their chances behind the two words before. Null and empty texts
    have only their end. Without training rows all words are equally unlikely.
    """
    documents = documents.withColumn("training", F.coalesce("training", F.lit(False)))
    parts = stored(chunks(documents), "text-chunks")
    size = parts.agg(F.sum(F.length("documents"))).first()[0] or 0
    buckets = 1 << max(0, math.ceil(math.log2(max(1, size / (4 << 20)))))
    counts = stored(corpus_counts(parts, buckets), "ngram-counts")
    total, distinct = (x or 0 for x in counts.filter("chunk = -1").agg(F.sum("size"), F.sum("level")).first())

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = Tokens(chunk.column("documents")[0].as_buffer())
        answers = answers.sort_by([("level", "ascending"), ("bucket", "ascending")])
        totals: dict[int, list[np.ndarray]] = {1: [], 2: [], 3: [np.empty(0, np.int64)]}
        for level, n, data in zip(answers.column("level").to_pylist(), answers.column("size").to_pylist(),
                                  answers.column("counts")):
            totals[level].append(_unpacked(data.as_buffer(), n).astype(np.int64))
        own = _scores(tokens, *(np.concatenate(totals[n]) for n in (1, 2, 3)), total, distinct)
        training = tokens.training[np.cumsum(tokens.sizes) - 1]
        return pa.table({"doc_id": pa.array(tokens.ids, pa.int64()), "training": training, "n_tokens": own[0],
                         "n_known": own[1], "train_tokens": np.full(len(own[0]), total), "base_score": own[2],
                         "score": own[3]})

    return parts.groupBy("chunk").cogroup(counts.filter("chunk >= 0").groupBy("chunk")).applyInArrow(
        score, "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double")
