"""Personal data in texts: fixed patterns, extended by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers whose
form leaves no doubt. Other number-like and address-like mentions are labelled by a
conditional random field over each document: neighbouring mentions are linked, and so
are distant ones that repeat the same letters and digits, however they are written.
Loopy message passing carries labels along these links, so that a phone number
written once in full is also found where its prefix is missing. Matches of the
patterns are fixed in the field and always stay.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_workload.llm.tables import with_fields
from clinic_workload.llm.words import blocks, text_bytes

KINDS = ("email", "ip", "card", "phone")
_OTHER = len(KINDS)
#: A mention takes the label of a kind that is at least this likely.
MIN_PROBABILITY = 0.6
ROUNDS = 12
#: Digits that two ways to write a phone number share at least.
MIN_SHARED = 7
#: No kind is less likely than this for a mention's shape alone.
MIN_SHARE = 0.05

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MENTION = re.compile(r"[+(]?[0-9](?:[ ().-]{0,3}[0-9]){6,}|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]++")
_DIGITS = re.compile(r"[^0-9]+")

_RARE = np.zeros(256, dtype=bool)
_RARE[[*range(48, 58), 64]] = True

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns as (start, end, kind), leftmost first per kind."""
    spans: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        if at >= end and (domain := _DOMAIN.match(text, at + 1)):
            start = _start_of_local(text, at, end)
            if start < at:
                end = domain.end()
                spans.append((start, end, 0))
        at = text.find("@", at + 1)
    spans += [(m.start(), m.end(), 1) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            spans.append((m.start(), m.end(), 2))
    if "+" in text:
        spans += [(m.start(), m.end(), 3) for m in _PHONE.finditer(text)
                  if 9 <= len(_DIGITS.sub("", m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _start_of_local(text: str, at: int, least: int) -> int:
    """Start of the run of address characters that ends before ``at``."""
    step, start = 64, at
    while start > least:
        low = max(least, start - step)
        runs = [m for m in _LOCAL.finditer(text, low, start) if m.end() == start]
        if not runs:
            break
        start = runs[0].start()
        if start > low:
            break
        step *= 2
    return start


def _key(mention: str) -> str:
    """What repeated mentions share: an address in lower case, or a number's last ten digits."""
    return mention.lower().rstrip(".") if "@" in mention else _DIGITS.sub("", mention)[-10:]


def _national(digits: str) -> str:
    return digits.lstrip("0")


class Phones:
    """Keys of phone numbers, found by any other way to write them.

    Two numbers are the same if, without leading zeros, the digits of one end in the
    other's: country and trunk prefixes may differ, and national numbers have any length.
    """

    def __init__(self, numbers: list[str]):
        self.whole: dict[str, str] = {}
        self.ends: dict[str, str] = {}
        for number in numbers:
            digits, key = _national(_DIGITS.sub("", number)), _key(number)
            self.whole.setdefault(digits, key)
            for i in range(len(digits) - MIN_SHARED + 1):
                self.ends.setdefault(digits[i:], key)

    def key(self, mention: str) -> str | None:
        digits = _national(_DIGITS.sub("", mention))
        if "@" in mention or not MIN_SHARED <= len(digits) <= 20:
            return None
        return self.ends.get(digits) or next(
            (self.whole[digits[i:]] for i in range(len(digits) - MIN_SHARED + 1) if digits[i:] in self.whole), None)


def _shape(mention: str) -> str:
    if "@" in mention:
        return "address"
    digits = len(_DIGITS.sub("", mention))
    return f"{'+' * (mention[0] == '+')}{min(digits, 20)}{'.' * (mention.count('.') == 3)}"


def mentions(text: str, base: list[Span]) -> list[tuple[int, int, int | None, str, str]]:
    """All mentions in order as (start, end, label if known, key, shape)."""
    found = [(a, b, kind, _key(text[a:b]), _shape(text[a:b])) for a, b, kind in base]
    taken = sorted((a, b) for a, b, _ in base)
    known = {m[3] for m in found}
    phones = Phones([text[a:b] for a, b, kind in base if kind == 3])
    i, reach = 0, 0
    for m in _MENTION.finditer(text):
        while i < len(taken) and taken[i][0] < m.end():
            reach = max(reach, taken[i][1])
            i += 1
        if reach <= m.start():
            key = _key(m[0])
            if key not in known and phones.whole:
                key = phones.key(m[0]) or key
            found.append((m.start(), m.end(), None, key, _shape(m[0])))
    return sorted(found, key=lambda x: x[:2])


def links(found: list) -> Iterator[tuple[int, int, str]]:
    """Neighbours, and each mention with the last and the surest one before it that has its key."""
    last: dict[str, int] = {}
    surest: dict[str, int] = {}
    for i, (_, _, label, key, _) in enumerate(found):
        if i:
            yield i - 1, i, "next"
        if key in last:
            yield last[key], i, "same"
            if surest[key] != last[key]:
                yield surest[key], i, "same"
        last[key] = i
        if key not in surest or (label is not None and found[surest[key]][2] is None):
            surest[key] = i


class Field:
    """Log potentials of shapes and links, from counts of labelled mentions.

    Each factor is fitted on its own (piecewise training), which for counts has a
    closed form. A mention that no pattern matches is no proof of another kind, so
    it weighs little against the kinds seen with its shape.
    """

    def __init__(self, counts: dict[tuple[str, str, int, int], int]):
        self.shapes: dict[str, np.ndarray] = {}
        totals: dict[str, np.ndarray] = {}
        agree, differ = {"next": 10, "same": 50}, {"next": 10, "same": 1}
        for (factor, shape, a, b), n in counts.items():
            if factor == "shape":
                totals.setdefault(shape, np.zeros(5))[a] += n
            elif a == b:
                agree[factor] += n
            else:
                differ[factor] += n
        for shape, seen in totals.items():
            share = (seen + 0.1) / (seen.sum() + 0.5)
            self.shapes[shape] = np.log(np.maximum(share, MIN_SHARE))
        self.unseen = np.log(np.array([MIN_SHARE] * 4 + [1 - 4 * MIN_SHARE]))
        self.links = {"same": min(5.0, math.log(agree["same"] / differ["same"])) * np.eye(5),
                      "next": min(0.3, max(0.0, math.log(agree["next"] / differ["next"]))) * np.eye(5)}

    def infer(self, found: list) -> np.ndarray:
        """Label probabilities of all mentions, by loopy sum-product."""
        own = np.array([self.shapes.get(m[4], self.unseen) if m[2] is None else
                        np.where(np.arange(5) == m[2], 0.0, -50.0) for m in found])
        edges = list(links(found))
        a, b = np.array([e[:2] for e in edges]).T
        tables = np.exp(np.array([self.links[e[2]] for e in edges]))
        source, target = np.concatenate((a, b)), np.concatenate((b, a))
        tables = np.concatenate((tables, tables.transpose(0, 2, 1)))
        back = np.roll(np.arange(len(source)), len(a))
        messages = np.zeros((len(source), 5))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            out = belief[source] - messages[back]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            sent = np.log(np.einsum("ei,eij->ej", out, tables))
            messages = 0.5 * messages + 0.5 * (sent - sent.max(axis=1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, messages)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)


def _possible(text: str, kind: int) -> bool:
    """Whether a mention can be of a kind at all, by its digits and marks."""
    digits = len(_DIGITS.sub("", text))
    return (("@" in text) == (kind == 0)) and (kind != 1 or text.count(".") == 3) and \
        (kind != 2 or 12 <= digits <= 19) and (kind != 3 or 7 <= digits <= 15)


def _with_rare(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Blocks of a batch, and their rows with a digit or an at sign."""
    for block in blocks(batch, "text"):
        data, ends = text_bytes(block.column(block.schema.get_field_index("text")))
        places = np.flatnonzero(_RARE[data])
        yield block, np.unique(np.searchsorted(ends, places, side="right") - 1).tolist()


def fit_field(documents: DataFrame) -> Field:
    """A field from the pattern matches in all documents; counts add up over partitions."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for block, rows in _with_rare(batch):
                for i in rows:
                    text = block.column(0)[i].as_py()
                    found = mentions(text, pattern_spans(text))
                    seen.update(("shape", m[4], _OTHER if m[2] is None else m[2], 0) for m in found)
                    seen.update((kind, "", found[a][2], found[b][2]) for a, b, kind in links(found)
                                if found[a][2] is not None and found[b][2] is not None)
        columns = list(zip(*[(*k, n) for k, n in seen.items()])) or [[]] * 5
        yield pa.record_batch([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                               *[pa.array(c, pa.int64()) for c in columns[2:]]], ["factor", "shape", "a", "b", "n"])

    rows = (documents.select("text").mapInArrow(count, "factor string, shape string, a long, b long, n long")
            .groupBy("factor", "shape", "a", "b").agg(F.sum("n").alias("n")).collect())
    return Field({(r.factor, r.shape, r.a, r.b): r.n for r in rows})


def find_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """Pattern matches, and these with the mentions that the field adds."""
    base = pattern_spans(text)
    found = mentions(text, base) if base else []
    if all(m[2] is not None for m in found):
        return base, base
    known = {m[3] for m in found if m[2] is not None}
    if not any(m[2] is None and m[3] in known for m in found):
        return base, base
    likely = field.infer(found)[:, :_OTHER]
    added = [(m[0], m[1], int(k)) for m, k, p in zip(found, likely.argmax(axis=1), likely.max(axis=1))
             if m[2] is None and m[3] in known and p >= MIN_PROBABILITY and _possible(text[m[0]:m[1]], int(k))]
    return base, sorted(base + added, key=lambda s: (s[0], s[2]))


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("base", pa.bool_())]))


def personal_data(documents: DataFrame, redact: bool = False) -> DataFrame:
    """``documents`` with ``pii_spans``: start, end (code points), kind, and whether a pattern matched.

    With ``redact``, every span in ``text`` is replaced by its kind in brackets. Null
    and empty texts have no spans. Own columns named ``pii_spans`` are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit_field(documents))
    documents = documents.drop("pii_spans")
    text_at = documents.columns.index("text")
    schema = with_fields(documents.schema,
                         "pii_spans array<struct<start: long, end: long, kind: string, base: boolean>>")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in _with_rare(batch):
                spans: list[list] = [[]] * block.num_rows
                changed = {}
                for i in rows:
                    text = block.column(text_at)[i].as_py()
                    base, every = find_spans(text, shared.value)
                    fixed = set(base)
                    spans[i] = [{"start": a, "end": b, "kind": KINDS[k], "base": (a, b, k) in fixed}
                                for a, b, k in every]
                    if redact and every:
                        changed[i] = redacted(text, every)
                columns = list(block.columns)
                if changed:
                    texts = columns[text_at].to_pylist()
                    for i, text in changed.items():
                        texts[i] = text
                    columns[text_at] = pa.array(texts, columns[text_at].type)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, _SPANS)], schema.names)

    return documents.mapInArrow(find, schema)


def redacted(text: str, spans: list[Span]) -> str:
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]
