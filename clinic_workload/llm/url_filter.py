"""URL verdicts from prefix rules, a block list and an exact cascade of Bloom filters.

The first filter holds the listed keys. The second holds the unlisted keys of the
corpus that the first lets through, the third the listed keys that pass the second,
and so on until a filter lets nothing wrong through. For every key of the corpus the
first filter that stops it tells whether it is listed, without a join and without error.
Only the few keys that the first filter wrongly lets through are ever compared with the list.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinic_workload.llm.tables import stored

#: Bits of one cascade's first filter at most. Longer lists are dealt into several cascades.
MAX_BITS = 1 << 28

#: Words whose presence in a host name puts the host on the block list.
BLOCKED_HOST_WORDS = ("casino", "ads", "adserver", "track", "tracker", "porn", "xxx", "betting", "malware", "phish")


def _hashes(key: str, level: int) -> list[Column]:
    return [F.xxhash64(F.col(key), F.lit(2 * level + i)) for i in (1, 2)]


def _positions(first, second, bits: int, hashes: int) -> list:
    return [(first + second * j) % bits for j in range(hashes)]


class Filter:
    """One level: its bits, and how many hashes set them."""

    def __init__(self, keys: DataFrame, key: str, level: int, count: int, false_rate: float):
        self.hashes = max(1, round(-math.log2(false_rate)))
        self.bits = 64 * max(1, math.ceil(count * self.hashes / math.log(2) / 64))
        first, second = (F.pmod(h, F.lit(self.bits)) for h in _hashes(key, level))
        at = F.explode(F.array(*_positions(first, second, self.bits, self.hashes)))
        words = (keys.select(at.alias("at")).groupBy(F.expr("at div 64").alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("value")).collect())
        self.words = np.zeros(self.bits // 64, dtype=np.int64)
        if words:
            self.words[[w.word for w in words]] = [w.value for w in words]

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        found = np.ones(len(first), dtype=bool)
        for at in _positions(first % self.bits, second % self.bits, self.bits, self.hashes):
            found &= (self.words[at // 64] >> (at % 64)) & 1 == 1
        return found


def cascade(listed: DataFrame, universe: DataFrame, key: str = "key") -> list[Filter]:
    """Filters that tell exactly which keys of ``universe`` are ``listed``.

    Both tables hold distinct keys; the list may hold keys that the universe lacks.
    """
    n, others = listed.count(), universe.count()
    inside, outside = listed, universe
    filters: list[Filter] = []
    while n:
        level = len(filters)
        rate = min(0.5, max(1e-6, n / max(others, 1) * math.sqrt(0.5))) if not level else 0.5
        filters.append(Filter(inside, key, level, n, rate))
        passed = outside.filter(member_of(filters[-1], key, level))
        passed = stored(passed if level else passed.join(listed, key, "left_anti"), "filter-level")
        inside, outside, n = passed, inside, passed.count()
    return filters


def member_of(level_filter: Filter, key: str, level: int = 0) -> Column:
    """Whether a filter holds a key."""
    @F.pandas_udf("boolean")
    def member(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(level_filter.holds(first.to_numpy(), second.to_numpy()))

    return member(*_hashes(key, level))


def listed_in(filters: Sequence[Filter], key: str) -> Column:
    """Whether a key of the corpus is listed: the first filter without it decides."""
    if not filters:
        return F.lit(False)

    @F.pandas_udf("boolean")
    def decide(*hashes: pd.Series) -> pd.Series:
        rest = np.ones(len(hashes[0]), dtype=bool)
        found = np.zeros(len(rest), dtype=bool)
        for level, one in enumerate(filters):
            passes = one.holds(hashes[2 * level].to_numpy(), hashes[2 * level + 1].to_numpy())
            found[rest & ~passes] = level % 2 == 1
            rest &= passes
        found[rest] = len(filters) % 2 == 1
        return pd.Series(found)

    return decide(*[h for level in range(len(filters)) for h in _hashes(key, level)])


def with_listed(rows: DataFrame, key: str, listed: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``rows`` with a boolean ``listed``: whether the table ``listed`` has their key in its column ``key``.

    Keys are dealt into as many cascades as keep each within ``max_bits``; every
    further one is a further pass over the rows. Null keys are not listed, and repeated
    ones count once. A column ``listed`` of ``rows`` is replaced.
    """
    listed = stored(listed.select("key").dropna().distinct(), "listed-keys")
    universe = stored(rows.select(F.col(key).alias("key")).dropna().distinct(), "corpus-keys")
    parts = 1 + listed.count() * 30 // max_bits
    rows = rows.withColumn("listed", F.lit(False))

    def own(name: str, part: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(parts)) == part

    for part in range(parts):
        filters = cascade(listed.filter(own("key", part)), universe.filter(own("key", part)))
        rows = rows.withColumn("listed", F.when(own(key, part) & F.col(key).isNotNull(), listed_in(filters, key))
                               .otherwise(F.col("listed")))
        if part + 1 < parts:
            rows = stored(rows, "filtered-rows")
    return rows


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    text = F.coalesce(F.col(url), F.lit(""))
    start = F.instr(text, "://")
    rest = F.when(start > 0, F.substring(text, start + 3, F.length(text))).otherwise("")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    return F.translate(host, letters, letters.lower()), F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def hosts_named(pages: DataFrame, words: Sequence[str] = BLOCKED_HOST_WORDS) -> DataFrame:
    """A block list (``key``) of the pages' hosts that have one of ``words`` between the dots and hyphens."""
    hosts = pages.select(url_parts()[0].alias("key")).distinct()
    return hosts.filter(F.arrays_overlap(F.split("key", r"[.\-:@]"), F.array(*[F.lit(w) for w in words])))


def url_verdicts(pages: DataFrame, rules: Sequence[tuple[str, str, str]], blocked: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` are (verdict, host, path start); a rule holds for its host and all
    subdomains, and the longest that fits decides. Where none fits, the hosts in column
    ``key`` of ``blocked`` are blocked, in lower case and without their subdomains. A URL that is
    null or has no host is allowed. Repeated pages each get their row; other columns are ignored.
    """
    host, path = url_parts()
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    fits = [(F.when(((F.col("host") == h) | F.col("host").endswith("." + h)) & F.col("path").startswith(p),
                    F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))))
            for v, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    pages = pages.withColumn("_rule", F.coalesce(*fits)) if fits else \
        pages.withColumn("_rule", F.lit(None).cast("struct<rule: string, verdict: string>"))
    return with_listed(pages, "host", blocked.filter("key <> ''")).select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
