"""Operators for training data, on small made-up rows, against brute force where that is exact."""

import random
import re
import string
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clinic_workload.llm import (contamination, language, main_text, near_duplicates, neighbours, ngram_model,
                                 packing, personal_data, quality, url_filter)
from clinic_workload.llm.elias_fano import EliasFano
from clinic_workload.llm.jobs import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, n_words string"


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: near copies, exact copies, short, empty, null and very long ones."""
    rng = random.Random(3)
    texts = [made_up_text(rng, rng.randint(20, 120)) for _ in range(60)]
    for text in texts[:20]:
        words = text.split()
        for changes in (0, 1, 3):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy).upper() if changes == 1 and text.isascii() else " ".join(copy))
    texts += [None, "", " \n ", "one two", "One  two", "?! 123", made_up_text(rng, 60_000)]
    rows = [(i, t, "x" if i % 2 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def lowered(text):
    return (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def shingles(text):
    words = WORD.findall(lowered(text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(documents, nothing):
    sets = {r.doc_id: shingles(r.text) for r in documents.collect()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    rows = near_duplicates.near_duplicate_groups(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == \
        {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.id: r.component for r in near_duplicates.components(links).collect()} == \
        {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_language_of_texts(spark, nothing):
    words = {"aa": "thing with other than", "bb": "nicht über straße schön"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=30)), lang, "") for i, lang in enumerate(["aa", "bb"] * 10)]
    rows += [(90, None, "aa", ""), (91, "12 !?", "bb", ""), (92, "", None, "")]
    found = language.identify_language(spark.createDataFrame(rows, DOCUMENTS), F.col("doc_id") < 10).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 90 else "und") and 0 <= r.lang_score <= 1 for r in found)
    assert language.identify_language(nothing, F.lit(True)).count() == 0


def test_documents_without_any_language_stay(spark):
    rows = [(1, "plain words", None, ""), (2, "12 !?", None, ""), (3, None, None, ""), (4, "été", None, "")]
    kept = corpus_pipeline.keep_identified_languages(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(1, "und"), (4, "und")}


def test_quality_separates_noise(spark, nothing):
    """Made-up labels: texts of symbols are bad."""
    rng = random.Random(2)
    texts = [made_up_text(rng, 50) if i % 3 else "### $$$ | " * 40 for i in range(300)] + [None, ""]
    docs = spark.createDataFrame([(i, t, None, "") for i, t in enumerate(texts)], DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, labels, F.col("doc_id") < 200).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.7) == (i % 3 > 0) for i in range(200, 300))
    assert quality.quality_scores(nothing, labels, F.lit(True)).count() == 0
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}


def test_benchmark_passages_match_brute_force(spark, documents, nothing):
    long = next(r.text for r in documents.collect() if r.doc_id == 5)
    items = [(1, " ".join(long.split()[3:18])), (2, "one TWO"), (3, None), (4, "?"), (5, "123"), (1, "one two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = word.findall(lowered(text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    for passes in (contamination.PASS_BYTES, 1):
        for r in contamination.benchmark_matches(documents, benchmark, pass_bytes=passes).collect():
            words, hit, found = word.findall(lowered(r.text)), set(), set()
            for size in {len(w) for w in windows}:
                for i in range(len(words) - size + 1):
                    if own := windows.get(tuple(words[i:i + size])):
                        hit.update(range(i, i + size))
                        found |= own
            assert (r.n_words, r.n_hit, {m["item"] for m in r.matches}) == (len(words), len(hit), found)
    assert contamination.decontaminated(nothing, benchmark).count() == 0
    assert contamination.decontaminated(documents, benchmark.limit(0)).count() == documents.count()


def test_model_scores_match_counts(documents, nothing):
    rows = {r.doc_id: WORD.findall(lowered(r.text)) + [None] for r in documents.collect()}
    counts = {}
    for i, tokens in rows.items():
        for token in tokens if i % 4 else []:
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    scored = ngram_model.model_scores(documents.withColumn("training", F.col("doc_id") % 4 != 0)).collect()
    assert len(scored) == len(rows)
    for r in scored:
        own = [counts.get(t, 0) for t in rows[r.doc_id]]
        base = sum(np.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1))) for c in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(c > 0 for c in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert ngram_model.model_scores(nothing.withColumn("training", F.lit(True))).count() == 0


def test_model_scores_use_two_words_of_context(documents):
    """Every score equals the one from plain counts, up to the rounding of stored scores."""
    texts = {r.doc_id: WORD.findall(lowered(r.text)) + [None] for r in documents.collect()}
    counts = Counter()
    for i, tokens in texts.items():
        for at, token in enumerate(tokens if i % 4 else []):
            before = [None, *tokens[:at]]
            counts.update([(token,), (before[-1], token)] + [(*before[-2:], token)] * (at > 0))
    total, distinct = sum(n for k, n in counts.items() if len(k) == 1), sum(len(k) == 1 for k in counts)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.5) / (total + 0.5 * (distinct + 1))
        prior = ngram_model.PRIOR
        return (counts[gram] + prior * chance(gram[1:])) / (counts[gram[:-1]] + prior)

    for r in ngram_model.model_scores(documents.withColumn("training", F.col("doc_id") % 4 != 0)).collect():
        own = [None, *texts[r.doc_id]]
        expected = sum(np.log10(chance(tuple(own[max(0, i - 2):i + 1]))) for i in range(1, len(own)))
        assert r.score == pytest.approx(expected, abs=1e-4 * len(own))


def test_elias_fano_finds_every_value():
    rng = np.random.default_rng(0)
    for size, top in ((0, 5), (1, 1), (1, 10 ** 12), (1000, 1200), (3000, 1 << 40), (200, 1 << 62)):
        values = np.unique(rng.integers(0, top, size, dtype=np.uint64))
        coded = EliasFano(values)
        asked = np.concatenate((values, values + np.uint64(1), rng.integers(0, 2 * top, 300, dtype=np.uint64)))
        place = {v: i for i, v in enumerate(values.tolist())}
        assert coded.find(asked).tolist() == [place.get(v, -1) for v in asked.tolist()]


def test_packing_fills_sequences():
    sizes = np.random.default_rng(1).integers(1, 101, 3000)
    sequence, offset = packing.sum_of_squares(sizes, 100)
    used = np.zeros(sequence.max() + 1, dtype=int)
    for s, at, size in sorted(zip(sequence, offset, sizes)):
        assert used[s] == at
        used[s] += size
    assert used.max() <= 100 and len(used) <= 1.03 * sizes.sum() / 100


def test_neighbours_recall_and_order(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 32)).astype(np.float32)
    vectors[10:60] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9001, None), (9002, [0.0] * 32), (9020, [float("nan")] * 32)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                                          F.col("vec_id") % 20 == 0, k=20, block_vectors=1500).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for q in range(0, 3000, 20):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        best = sorted((i for i in range(3000) if i != q), key=lambda i: (-exact[q, i], i))[:20]
        assert [r.rank for r in own] == list(range(1, 21)) and [r.score for r in own] == \
            sorted((r.score for r in own), reverse=True)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 150 * 20


def test_personal_data_patterns_and_repeats():
    """Made-up addresses and numbers."""
    text = "Call +1 (017) 555-7713 or 017-555-7713, a.b@mail.example, 10.0.0.256 and 10.1.2.3."
    field = personal_data.Field({})
    base, every = personal_data.find_spans(text, field)
    assert [text[a:b] for a, b, _ in base] == ["+1 (017) 555-7713", "a.b@mail.example", "10.1.2.3"]
    assert [text[a:b] for a, b, _ in every][1] == "017-555-7713"
    assert personal_data.redacted(text, every).startswith("Call [PHONE] or [PHONE], [EMAIL]")
    assert personal_data.find_spans("numbers 12345678 and 017-555-7713", field) == ([], [])
    assert personal_data.pattern_spans("1" * 50_000 + "a" * 50_000 + "@") == []


@pytest.mark.parametrize("full, short", [
    ("+33 1 23 45 67 89", "01 23 45 67 89"), ("+34 612 345 678", "612 345 678"), ("+45 32 12 34 56", "32 12 34 56"),
    ("+33 1 23 45 67 89", "0033 1 23 45 67 89"), ("+33 1 23 45 67 89", "011 33 1 23 45 67 89"),
    ("+7 912 345-67-89", "8 912 345-67-89")])
def test_phone_numbers_repeat_in_national_form(full, short):
    """Made-up numbers."""
    text = f"Call {full}, at home {short}, order 7654321."
    every = personal_data.find_spans(text, personal_data.Field({}))[1]
    assert personal_data.redacted(text, every) == "Call [PHONE], at home [PHONE], order 7654321."


def test_url_verdicts(spark):
    """Made-up hosts."""
    urls = ["http://a.example.org/es/1", "http://example.org/en/12", "http://b.org", "https://X.Casino-win.net/a?b",
            "http://news.net/x", None, "no host", "http://shop.com/de/?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/de/")]
    found = url_filter.url_verdicts(pages, rules, url_filter.hosts_named(pages))
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert rows == {0: ("a.example.org", "/es/1", "example.org/es/", "block"),
                    1: ("example.org", "/en/12", "org/", "allow"), 2: ("b.org", "", None, "allow"),
                    3: ("x.casino-win.net", "/a", None, "block"), 4: ("news.net", "/x", None, "allow"),
                    5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("shop.com", "/de/", "com/de/", "block")}


@pytest.mark.parametrize("max_bits", [url_filter.MAX_BITS, 30_000])
def test_cascade_equals_a_join_with_the_list(spark, max_bits):
    """Made-up hosts, some listed; the list has others too, repeated rows and nulls."""
    hosts = spark.range(20_000).selectExpr("if(id % 50 = 0, null, concat('h', id % 6000, '.example')) as host",
                                           "id as listed", "'x' as key")
    block = spark.range(3_000).selectExpr("if(id = 7, null, concat('h', (id * 7) % 9000, '.example')) as key",
                                          "id as host")
    found = url_filter.with_listed(hosts, "host", block.union(block), max_bits)
    joined = hosts.join(block.select("key").distinct().withColumnRenamed("key", "host"), "host", "left_semi")
    assert found.count() == 20_000
    assert found.filter("listed").groupBy("host").count().exceptAll(joined.groupBy("host").count()).isEmpty()
    assert found.filter("listed").count() == joined.count() > 0


def test_url_verdicts_of_odd_tables(spark):
    """Made-up hosts: no rows, no list, repeated rows and columns with clashing names."""
    schema = "page_id long, url string, host string, listed string, key int"
    rows = [(1, "http://a.example/x", "b", "c", 1), (1, "http://a.example/x", "b", "c", 1), (None, None, None, None, None)]
    block = spark.createDataFrame([("a.example",), ("",)], "key string")
    pages = spark.createDataFrame(rows, schema)
    assert url_filter.url_verdicts(pages.limit(0), [], block).count() == 0
    for listed, verdict in ((block, "block"), (block.limit(0), "allow")):
        found = sorted((r.page_id or 0, r.host, r.verdict) for r in url_filter.url_verdicts(pages, [], listed).collect())
        assert found == [(0, "", "allow"), (1, "a.example", verdict), (1, "a.example", verdict)]


def test_main_text_of_pages(spark):
    """Made-up pages: the article stays, what surrounds it goes."""
    page = ("<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><a href='/'>Menu</a></nav>"
            "<div class='ad'>Buy</div><article><h1>Title {0}</h1><p>First &amp; <b>bold</b>\n text {0}<p>Second</p>"
            "<div class='comments'>Nice!</div></article><footer>End</footer></body></html>")
    rows = [(i, "http://h.example/x", page.format(i)) for i in range(5)] + [(9, None, None), (10, "bad", "")]
    found = {r.page_id: r.text for r in main_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\n\nFirst & bold text {i}\n\nSecond" for i in range(5)} | {9: "", 10: ""}


def test_main_text_without_the_text_of_the_template(spark):
    """Made-up pages: a notice that every page repeats goes, a text that only copies share stays."""
    page = ("<body><article><h1>Title {0}</h1><div class='xk'>Read our terms</div><p>Body of page {0}</p>"
            "<p>All rights are with us</p></article></body>")
    rows = [(i, "http://h.example/x", page.format(i)) for i in range(60)]
    rows += [(100 + i, "http://copies.example/x", page.format("one")) for i in range(60)]
    found = {r.page_id: r.text for r in main_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    copied = "Title one\n\nRead our terms\n\nBody of page one\n\nAll rights are with us"
    assert found == {i: f"Title {i}\n\nBody of page {i}" for i in range(60)} | {100 + i: copied for i in range(60)}


def test_article_of_a_site_with_meaningless_names(spark):
    """Made-up pages: only the nested template tells the article from the menu, adverts and footer around it."""
    page = ("<body><div class='zq'><div class='k1'><a href='/{0}'>Menu {0}</a></div><div class='k2'>Buy {0} now</div>"
            "<div class='k3'><div class='k4'><h1>Title {0}</h1></div><div class='k5'><p>{1}</p><p>End {0}</p></div></div>"
            "<div class='k6'>Seen {0} times</div></div></body>")
    texts = [" ".join([f"word{i}"] * (40 if i % 5 else 1)) for i in range(60)]
    rows = [(i, "http://h.example/x", page.format(i, t)) for i, t in enumerate(texts)]
    found = {r.page_id: r.text for r in main_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\n\n{t}\n\nEnd {i}" for i, t in enumerate(texts)}


def test_main_slot():
    body, post = "/body", "/body/div.a/div.b"
    assert main_text.main_slot({}) == main_text.main_slot({body: 9, post: 900}) == body
    assert main_text.main_slot({body: 0, "/body/div.c": 9, post: 5, post + "/div.d": 900}) == post
    assert main_text.main_slot({body: 0, "/body/div.c": 50, post: 50}) == body
    assert main_text.main_slot({body: 0, "/body/h1": 5, post: 50}) == body


@pytest.mark.parametrize("page", [
    "<form><nav><a href='/'>Menu</a></nav>{}<footer>End</footer></form>",
    "<div class='content-sidebar-wrap'><main>{}</main><div class='sidebar'>Other</div></div>",
    "<div>Today</div><form><div class='content-sidebar-wrap'>{}</div></form>",
    "<article>{}</article><div class='comments'>" + "Nice! " * 500 + "</div>",
])
def test_names_do_not_hide_the_article(page):
    """Made-up pages."""
    text = " ".join(["long text"] * 30)
    found = main_text.slot_text(page.format(f"<h1>Title</h1><p>{text}</p>"), set())
    assert found.removeprefix("Today\n\n") == f"Title\n\n{text}"


def test_main_text_keeps_all_parts_of_an_article(spark):
    """Made-up pages: headline, lead and a rare box stay, however short they are beside the text."""
    text = " ".join(["long text"] * 200)
    page = ("<body><div class='ad'>Buy</div><article><header class='entry-header'><h1>Title {0}</h1></header>Lead {0}{1}"
            "<div class='entry-content'>" + text + " {0}</div></article></body>")
    rows = [(i, "http://h.example/x", page.format(i, "<table><tr><td>Box</table>" * (i == 3))) for i in range(20)]
    found = {r.page_id: r.text for r in main_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\n\nLead {i}\n\n{'Box' + chr(10) * 2 if i == 3 else ''}{text} {i}" for i in range(20)}


@pytest.mark.parametrize("page,text", [
    ("<article><p>One<svg class='i'/> two</p><p>Three</p></article>", "One two\n\nThree"),
    ("<html><head><meta charset='x'><title>t</title><article><p>No end of the head</p></article>", "No end of the head"),
    ("<p>Since <math><mi>x</mi> = <mn>2</mn></math> holds</p>", "Since x = 2 holds"),
    ("<p>Kept</p><!-- not closed > <p>gone", "Kept"),
    ("<p>a < b and c</p><p>1 <2", "a < b and c\n\n1 <2"),
])
def test_main_text_of_unusual_markup(page, text):
    assert main_text.slot_text(page, set()) == text


def test_broken_pages_and_texts_take_seconds():
    """Made-up input of 5 MB each: tags that never end, elements that are never closed, letters without a space."""
    start = time.monotonic()
    assert main_text.slot_text("<p>Text</p>" + "<a " * 1_700_000, set()).startswith("Text")
    assert main_text.slot_text("<div>" * 1_000_000 + "Text", set()) == "Text"
    letters = "a" * 5_000_000
    assert personal_data.pattern_spans(f"{letters} 1 x@example.org") == [(5_000_003, 5_000_016, 0)]
    assert len(list(personal_data._MENTION.finditer(f"{letters} 1 x@example.org"))) == 1
    assert time.monotonic() - start < 60


def test_pages_delivered_twice_have_the_same_text(spark):
    """Made-up pages with a heading of their own beside the template's notice."""
    page = "<body><article><h2>Part</h2><h1>Title {0}</h1><div>Read our terms</div><p>Body {0}</p></article></body>"
    rows = [(i, "http://h.example/x", page.format(i) if i % 2 else page.format(i).replace("<h2>Part</h2>", ""))
            for i in range(60)]
    once, twice = [sorted(tuple(r) for r in main_text.main_text(
        spark.createDataFrame(x, "page_id long, url string, html string")).collect()) for x in (rows, rows * 2)]
    assert twice == sorted(once * 2) and "Part" in once[1][2]


def test_token_ids_of_every_letter():
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = packing.WordIds(file.read())
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha()]
    words = letters + [f"a{c}b" for c in letters] + ["İstanbul", "İstanbul,", "don't", "ﬁne"]
    flat, count = encoder._encoded(words)
    plain = [e.ids for e in encoder.tokenizer.encode_batch(words, add_special_tokens=False)]
    assert count.tolist() == [len(ids) for ids in plain] and flat.tolist() == [i for ids in plain for i in ids]


def test_repeated_rows_and_large_nodes_of_near_copies(spark, monkeypatch):
    """Made-up texts: one large group of near copies, pairs of its own beside it, and rows delivered twice."""
    monkeypatch.setattr(near_duplicates, "TASK_NODE", 150)
    rng = random.Random(8)
    base, texts = made_up_text(rng, 150).split(), []
    for _ in range(600):
        words = list(base)
        words[rng.randrange(150)] = f"w{rng.randrange(10 ** 6)}"
        texts.append(" ".join(words))
    texts += [made_up_text(rng, 60) for _ in range(100)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(650, texts[650])]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == sorted((i, i if i >= 600 else 0) for i, _ in rows)


def test_one_document_of_each_group_of_copies_stays(spark):
    """Made-up rows: copies, a row delivered twice, and one id with two texts of which one is a copy."""
    rng = random.Random(4)
    one, two, three = (made_up_text(rng, 50) for _ in range(3))
    rows = [(1, one, "x"), (2, one, "x"), (3, two, "x"), (3, two, "x"), (4, one, "x"), (4, three, "x"), (None, three, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(0, three), (1, one), (3, two), (4, one), (4, three)])


def test_neighbours_of_odd_tables(spark, monkeypatch):
    """Made-up vectors of two lengths, repeated rows, clashing columns, and queries in several groups."""
    monkeypatch.setattr(neighbours, "GROUP_QUERIES", 7)
    rng = np.random.default_rng(9)
    rows = [(i, rng.normal(size=8 if i % 3 else 5).tolist(), 0, "x") for i in range(90)]
    schema = "vec_id long, embedding array<double>, block int, length string"
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows + rows[:2], schema), F.col("vec_id") % 2 == 0,
                                          k=3, block_vectors=25).collect()
    vectors = [np.array(r[1]) for r in rows]
    for q in range(2, 90, 2):
        alike = [i for i in [*range(90), 0, 1] if i != q and len(vectors[i]) == len(vectors[q])]
        best = sorted((-float((vectors[i] * vectors[q]).sum()), i) for i in alike)[:3]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [(r.vec_id, r.score) for r in own] == [(i, pytest.approx(-s)) for s, i in best]
    assert neighbours.nearest_neighbours(spark.createDataFrame([], schema), F.col("vec_id") % 2 == 0).count() == 0
