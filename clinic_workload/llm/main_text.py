"""Main text of web pages from templates deduced per host.

Pages of one host come from few templates. Every element's opening and closing tag,
told apart by the elements around it, and every block of text is a token; its
occurrence vector says how often each page of the host holds it. Tokens with equal
vectors form an equivalence class, which is valid if it holds an element from its
opening to its closing tag. Text in a valid class comes from the template: wherever its
elements stand, so does the same text. All other text fills the template's slots.

The elements of a host's valid classes nest into its template. Going inwards from the body,
its main slot is the element behind which the text no longer gathers in one place: the menus,
adverts and footers around it are left outside, headline and lead are inside.

Names of elements are hints. Where they mark an article, or text beside it, that
holds; a page without such names has the text of its main slot. Where names would leave a page
without its text, they do not count.

Vectors are never stored: a token's vector is recognised by a hash that adds up over
pages, so that each token of a host costs one row, however many pages the host has.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from heapq import nlargest

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_workload.llm.tables import stored, url_host

#: Pages with different texts that a token must be on before it can belong to a template.
MIN_PAGES = 8

#: Elements within each other that are told apart; deeper ones count as text of the last of them.
MAX_DEPTH = 512
#: Vectors are added modulo this, so that each token's sum fits into a long.
VECTOR_RANGE = 1 << 62

#: Elements that structure a page; the path of a token consists of these.
CONTAINERS = frozenset("body header nav main article section aside footer div form ul ol dl table "
                       "figure details dialog menu h1".split())
#: Elements that end a block of text.
BLOCKS = CONTAINERS | frozenset("html head title p h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot "
                                "caption pre blockquote address hr figcaption summary fieldset legend option "
                                "center hgroup search".split())
#: Elements whose text is never shown as part of an article.
SILENT = frozenset("script style noscript template head title svg iframe object select button textarea "
                   "canvas audio video datalist label input".split())
#: Elements of a page's head. Any other one begins the body, as the head's end tag is optional.
HEAD = frozenset("head title meta link base script style noscript template".split())
#: Elements, and words of class and id attributes, that mark text beside the article.
ASIDE = frozenset("nav header footer aside form menu dialog".split())
ASIDE_WORDS = frozenset("ad ads advert advertisement adverts sponsor sponsored promo banner cookie cookies consent "
                        "notice alert popup modal nav navbar navigation menu breadcrumb breadcrumbs sidebar side "
                        "header footer foot comment comments disqus reply replies respond related share social "
                        "newsletter subscribe signup login search widget toolbar copyright legal pagination pager "
                        "recommended".split())
#: Those of them that mark other people's text, which may be longer than the article.
REPLY_WORDS = frozenset("comment comments disqus reply replies respond".split())
ARTICLE_WORDS = frozenset("article content post entry story main".split())

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?!svg\b[^>]*/>)(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+|[^>]*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_NO_TAG = re.compile("<(?!!--)")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile(r"[a-z]+")
#: Numbers behind a name tell elements apart; longer ones are taken for those of single pages.
_LABEL = re.compile(r"[a-z]+(?:[0-9]{1,2}(?![0-9]))?")


class Element:
    """An open structuring element: its path from the body and what its names say.

    ``aside`` has the paths of the elements around it, and its own, that are named as text
    beside the article.
    """

    __slots__ = ("name", "path", "aside", "article", "reply")

    def __init__(self, name: str, attributes: str, parent: Element | None):
        words: set[str] = set()
        labels: set[str] = set()
        if attributes and "=" in attributes and name != "h1":
            names = " ".join(_NAMES.findall(attributes)).lower()
            words, labels = set(_WORD.findall(names)), set(_LABEL.findall(names))
        self.name = name
        self.path = (parent.path if parent else "") + "/" + ".".join([name, *sorted(labels)])
        marks = words & ASIDE_WORDS | {name} & ASIDE
        if "header" in marks and parent is not None and (
                words & ARTICLE_WORDS - {"main"} or "/article" in parent.path
                or parent.article and "header" not in words):
            marks.discard("header")
        self.aside = (parent.aside if parent else ()) + ((self.path,) if marks else ())
        self.reply = bool(marks & REPLY_WORDS) or (parent is not None and parent.reply)
        self.article = not marks and (name in ("article", "main") or not ARTICLE_WORDS.isdisjoint(words)) or \
            (parent is not None and parent.article)


def read_page(page: str) -> Iterator[tuple[str, str, Element, bool]]:
    """Pieces of a page in order, as (kind, text, surrounding element, in a link).

    ``open`` and ``close`` are structuring elements, ``break`` ends a block of text,
    and ``text`` is markup-free text with its character references still in place.
    """
    root = Element("body", "", None)
    stack, silent, links, at, deeper = [root], None, 0, 0, 0
    # Behind the last ">" there is no tag, and looking for one would scan the rest again and again.
    last = page.rfind(">") + 1
    page = page[:last] + _NO_TAG.sub("&lt;", page[last:])
    for m in _PIECE.finditer(page):
        if m.start() > at and not silent:
            yield "text", page[at:m.start()], stack[-1], links > 0
        at = m.end()
        name = m[3] and m[3].lower()
        if not name:
            continue
        if silent:
            begins_body = name == "body" or silent == "head" and name not in HEAD
            if m[2] and name == silent or begins_body:
                silent = None
            if not begins_body:
                continue
        if name in SILENT:
            silent = None if m[2] or name == "input" or m[4].endswith("/") else name
        elif name == "a":
            links = 0 if m[2] else 1
        elif name == "br":
            yield "text", " ", stack[-1], links > 0
        elif name in CONTAINERS and name != "body":
            yield "break", "", stack[-1], False
            if deeper or not m[2] and len(stack) == MAX_DEPTH:
                deeper += -1 if m[2] else 1
            elif not m[2]:
                stack.append(Element(name, m[4], stack[-1]))
                yield "open", "", stack[-1], False
            elif any(e.name == name for e in stack[1:]):
                while (closed := stack.pop()).name != name:
                    pass
                yield "close", "", closed, False
        elif name in BLOCKS:
            yield "break", "", stack[-1], False
    if at < len(page) and not silent:
        yield "text", page[at:], stack[-1], links > 0


def page_blocks(page: str) -> Iterator[tuple[str, Element, str, int]]:
    """Structuring tags and whole blocks of text in order, as (kind, element, text, characters in links)."""
    parts: list[str] = []
    within, in_links = None, 0
    for kind, text, element, linked in read_page(page):
        if kind == "text":
            parts.append(text)
            within = element
            in_links += linked * len(text.strip())
            continue
        if parts:
            if block := " ".join("".join(parts).split()):
                yield "text", within, block, in_links
            parts.clear()
            in_links = 0
        if kind != "break":
            yield kind, element, "", 0
    if block := " ".join("".join(parts).split()):
        yield "text", within, block, in_links


def text_key(block: str) -> int:
    return xxhash.xxh64_intdigest(block) >> 1


def page_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per host and token of some pages: hash of the vector, marks of the pages, and characters.

    An opening tag counts the characters outside links that its element holds directly. A text
    counts its own, and ``within`` is the path of its element.
    Each page sets one of 64 marks by its three longest blocks, so that copies of a
    page count once. Sums are made within the partition first, so that a host with many
    pages sends few rows for its template.
    """
    sums: dict[tuple[str, str], list] = {}

    def flush() -> pd.DataFrame:
        rows = [(*k, *v) for k, v in sums.items()]
        sums.clear()
        return pd.DataFrame(rows, columns=["host", "token", "vector", "marks", "chars", "within"])

    for batch in batches:
        for number, url, page in zip(batch["page_id"], batch["url"], batch["html"]):
            if not isinstance(page, str):
                continue
            host = url_host(url)
            seen = Counter(("/body", "/body>"))
            chars: Counter = Counter()
            within: dict[str, int] = {}
            texts = set()
            for kind, element, text, linked in page_blocks(page):
                if kind == "text":
                    texts.add(text)
                    token = f"#{text_key(text)}"
                    seen[token] += 1
                    chars[token] += max(0, len(text) - linked)
                    chars[element.path] += max(0, len(text) - linked)
                    within[token] = text_key(element.path)
                else:
                    seen[element.path + ">" * (kind == "close")] += 1
            longest = nlargest(3, texts, key=lambda t: (len(t), t))
            mark = 1 << (text_key("\n".join(longest)) & 63)
            mark -= (mark >> 63) << 64
            vectors: dict[int, int] = {}
            for token, times in seen.items():
                if (vector := vectors.get(times)) is None:
                    vector = vectors[times] = xxhash.xxh64_intdigest(f"{number}:{times}") % VECTOR_RANGE
                if (own := sums.get((host, token))) is None:
                    sums[host, token] = [vector, mark, chars[token], within.get(token, 0)]
                else:
                    own[0] = (own[0] + vector) % VECTOR_RANGE
                    own[1] |= mark
                    own[2] += chars[token]
                    own[3] = max(own[3], within.get(token, 0))
        if len(sums) > 200_000:
            yield flush()
    yield flush()


def main_slot(elements: dict[str, int]) -> str:
    """Path of the main slot of a template: its elements by path, with the characters that vary in each.

    The way inwards goes on while an element has no such text of its own, over half of the
    text within it is in one of the next elements, and no headline is in the others.
    """
    inner: dict[str, list[str]] = {}
    total = Counter(elements)
    for path in sorted(elements, key=len, reverse=True):
        around = path.rpartition("/")[0]
        while around and around not in elements:
            around = around.rpartition("/")[0]
        if around:
            inner.setdefault(around, []).append(path)
            total[around] += total[path]
    headlines = [path for path in elements if path.endswith("/h1") and elements[path]]
    slot = "/body"
    while not elements.get(slot) and slot in inner:
        most = max(inner[slot], key=lambda path: (total[path], path))
        if 2 * total[most] <= total[slot] or most.endswith("/h1") or any(
                h.startswith(slot + "/") and not h.startswith(most + "/") for h in headlines):
            break
        slot = most
    return slot


def host_templates(pages: DataFrame) -> DataFrame:
    """One row per host with a template: ``host``, ``fixed``, the keys of its text, and ``slot``, its main slot."""
    vector = F.sum(F.col("vector").cast("decimal(38,0)")) % F.lit(VECTOR_RANGE).cast("decimal(38,0)")
    tokens = (pages.select("page_id", "url", "html")
              .mapInPandas(page_tokens, "host string, token string, vector long, marks long, chars long, within long")
              .groupBy("host", "token").agg(vector.alias("vector"), F.bit_or("marks").alias("marks"),
                                            F.sum("chars").alias("chars"), F.max("within").alias("within"))
              .filter(F.bit_count("marks") >= MIN_PAGES))
    token = F.col("token")
    is_text, closes = token.startswith("#"), token.endswith(">")
    key = F.substring(token, 2, 20).cast("long").alias("key")
    classes = tokens.groupBy("host", "vector").agg(
        F.collect_list(F.when(~is_text & ~closes, F.struct(token.alias("path"), "chars"))).alias("opened"),
        F.collect_set(F.when(closes, F.rtrim(token, F.lit(">")))).alias("closed"),
        F.collect_list(F.when(is_text, F.struct(key, "chars", "within"))).alias("texts"))
    whole = F.filter("opened", lambda e: F.array_contains("closed", e["path"]))
    valid = classes.withColumn("opened", whole).filter(F.size("opened") > 0).groupBy("host").agg(
        F.flatten(F.collect_list("opened")).alias("elements"), F.flatten(F.collect_list("texts")).alias("texts"))

    def nest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots = []
            for elements, texts in zip(batch["elements"], batch["texts"]):
                fixed: Counter = Counter()
                for text in texts:
                    fixed[text["within"]] += text["chars"]
                slots.append(main_slot({e["path"]: max(0, e["chars"] - fixed[text_key(e["path"])]) for e in elements}))
            yield pd.DataFrame({"host": batch["host"], "fixed": [[t["key"] for t in texts] for texts in batch["texts"]],
                                "slot": slots})

    return valid.mapInPandas(nest, "host string, fixed array<long>, slot string")


def slot_text(page: str | None, fixed: set[int], slot: str = "/body") -> str:
    """Text of a page's article, without the template's text: what names mark as it, or else the main slot's."""
    if not page:
        return ""
    found = [(element, text, linked) for kind, element, text, linked in page_blocks(page)
             if kind == "text" and not (fixed and text_key(text) in fixed)]
    own: Counter = Counter()
    articles: Counter = Counter()
    replies = set()
    for element, text, linked in found:
        own[element.aside] += max(0, len(text) - linked)
        articles[element.aside] += len(text) * element.article
        if element.reply:
            replies.add(element.aside)
    outside = own[()]
    most = max(own, key=lambda k: (own[k], -len(k)), default=())
    wrapped = most and (not outside or (articles[most] and not articles[()])
                        or (own[most] > 10 * outside and most not in replies))
    around = set(most) if wrapped else set()
    kept = [x for x in found if around.issuperset(x[0].aside)]
    article = [x for x in kept if x[0].article]
    if not article:
        kept = [x for x in kept if f"{x[0].path}/".startswith(f"{slot}/")] or kept
    if 10 * sum(len(x[1]) for x in article) < sum(len(x[1]) - x[2] for x in kept):
        links: Counter = Counter()
        for element, text, linked in kept:
            links[element.path.removesuffix("/h1")] += 2 * linked - len(text)
        article = [x for x in kept if links[x[0].path.removesuffix("/h1")] <= 0]
    texts = (" ".join(entities.unescape(text).split()) for _, text, _ in article or kept)
    return "\n\n".join(t for t in texts if t)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A page whose html is null or empty has an empty text. A page without a URL
    belongs to the host without a name. Hosts with few different pages show no template, so
    that names alone tell their articles. Other columns of ``pages`` are ignored.
    """
    templates = stored(host_templates(pages), "page-templates")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1))
    with_fixed = (pages.select("page_id", "url", "html", host.alias("host"))
                  .join(templates, "host", "left").select("page_id", "url", "html", "fixed", "slot"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [slot_text(p if isinstance(p, str) else None, set(f) if f is not None else set(), s or "/body")
                     for p, f, s in zip(batch["html"], batch["fixed"], batch["slot"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return with_fixed.mapInPandas(extract, f"page_id {kind}, url string, text string, n_chars long")
