"""Draws towards a target and token counts, on small made-up rows, against plain computations."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from clinic_workload.llm import jobs
from clinic_workload.llm.resampling import Draw, features, resampled
from clinic_workload.llm.token_counts import token_counts

SCHEMA = "doc_id long, text string, score string, n_tokens string"
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with odd spaces, marks and letters; empty, null, repeated and very long ones."""
    rng = random.Random(11)
    parts = ["the", "The", "é", "İ", " ", "  ", "\n", "\r\n", "\t", "▁", "<s>", "</s>", "x1", ",", "😀", "\x00", "ing"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(0, 90))) for _ in range(300)]
    texts += [None, "", " ", "a" * 200_000, "one two " * 30_000, "same text of the rows " * 9]
    found = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return found + [found[-1]] * 2 + [(None, "no id " * 20, "clash", "clash")]


def plain_features(text, longest):
    words = [w.lower() for w in WORD.findall(re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))]
    return [zlib.crc32(b" ".join(words[i:i + n])) for n in range(1, longest + 1)
            for i in range(len(words) - n + 1)], len(words)


def plain_draw(rows, target, draw):
    s, t = (Counter(f % draw.buckets for text in texts for f in plain_features(text, draw.words)[0])
            for texts in ([r[1] for r in rows], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    found = []
    for doc_id, text, *_ in rows:
        own, n_words = plain_features(text, draw.words)
        gains = [math.floor(1000 * math.log((t[f % draw.buckets] + 1) * (all_s + draw.buckets)
                                            / ((s[f % draw.buckets] + 1) * (all_t + draw.buckets)))) for f in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{draw.seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        found.append([doc_id, n_words, len(own), weight,
                      weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in found if r[1] >= draw.least_words),
                  key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(able[:len(able) * draw.percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, found), key=str)


@pytest.mark.parametrize("draw", [Draw(), Draw(words=3, buckets=500, least_words=5, percent=60, seed=7)])
def test_draw_matches_plain_computation(spark, rows, draw):
    target = ["The one of these", None, "x1 ing the the", ""]
    got = resampled(spark.createDataFrame(rows, SCHEMA).repartition(4),
                    spark.createDataFrame([(t,) for t in target], "text string"), draw)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_draw(rows, target, draw)


def test_features_continue_checksums():
    for text in ("", "One", "one TWO thrÉe,four\x00five"):
        own, n_words = plain_features(text, 3)
        assert features(text, 3) == (Counter(own), n_words)


def test_token_counts_match_the_encoder(spark, rows):
    model = jobs.tokenizer_file(name="piece_bpe_32k.model")
    encoder = SentencePieceProcessor(model_file=model)
    got = token_counts(spark.createDataFrame(rows, SCHEMA).repartition(4), model)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens"]
    want = [(i, len((t or "").encode()), len(encoder.encode(t or ""))) for i, t, *_ in rows]
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(want, key=str)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "one two " * 20, "", "")], SCHEMA)
    assert resampled(nothing, some).count() == 0
    assert [r["rank"] for r in resampled(some, nothing).collect()] == [None]
    assert token_counts(nothing, jobs.tokenizer_file(name="piece_bpe_32k.model")).count() == 0


def test_jobs_return_their_columns(spark, tiny):
    drawn = jobs.run_target_resampling(spark, tiny)
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    counts = jobs.run_token_counts(spark, tiny)
    assert counts.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_tokens", "bigint"),
                             ("over_limit", "boolean")]
    documents = spark.read.parquet(os.path.join(tiny, "documents.parquet")).count()
    assert drawn.count() == counts.count() == documents
