"""Learned operators by held-out accuracy and brute force, on made-up rows."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ehrflow.llm.labeller import extract_main_text, fit_labeller
from ehrflow.llm.language import fit_languages, identify_languages
from ehrflow.llm.neighbours import fit_router, nearest_neighbours
from ehrflow.llm.pageblocks import page_blocks
from ehrflow.llm.quality import fit_quality, score_quality
from ehrflow.llm.textfeatures import drawn

# Invented words in the manner of four languages.
SYLLABLES = {"en": "th ing er on the wh ly", "de": "ung sch ein keit ver ß ich", "fr": "eau oi que é ment aux", "es": "ción os ar ñ que ado"}


def invented(draw, language, words):
    parts = SYLLABLES[language].split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts(spark):
    draw = random.Random(8)
    rows = [(i, invented(draw, lang, draw.randint(20, 90)), lang) for i in range(480) for lang in [draw.choice(list(SYLLABLES))]]
    bad = {i for i, _, _ in rows if draw.random() < 0.3}
    rows = [(i, " ".join(f"{w}{draw.choice('*#%')}" for w in t.split()) if i in bad else t, lang) for i, t, lang in rows]
    rows += [(1000, None, "en"), (1001, "", None), (1002, "12 !? 34", "de"), (1003, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), bad


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_languages(texts):
    docs, _ = texts
    truth = {r.doc_id: r.lang for r in docs.collect()}
    rows = identify_languages(docs, fit_languages(docs)).collect()
    assert len(rows) == len(truth) and all(r.held_out == is_held_out(r.doc_id) and 0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in rows if r.doc_id >= 1000} == {"und"}
    held = [r for r in rows if r.held_out and r.doc_id < 1000]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.98 * len(held)


def test_languages_without_labels(texts):
    docs = texts[0].withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in identify_languages(docs, fit_languages(docs)).collect()} == {"und"}


def test_quality(spark, texts):
    docs, bad = texts
    labels = spark.createDataFrame([(i, int(i not in bad)) for i in range(480)] + [(1, None)], "doc_id bigint, quality int")
    rows = score_quality(docs, fit_quality(docs, labels)).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 1000]
    assert len(rows) == 484 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == int(r.doc_id not in bad) for r in held) >= 0.95 * len(held)


@pytest.mark.parametrize("share", [0.3, 0.7])
def test_quality_from_good_documents_alone(spark, share):
    draw = random.Random(31)
    bad = {i for i in range(1200) if draw.random() > share}
    words = lambda i: invented(draw, "en", draw.randint(20, 90)).split()
    docs = spark.createDataFrame([(i, " ".join(w + draw.choice("*#%") if i in bad else w for w in words(i))) for i in range(1200)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 1200, 2) if i not in bad], "doc_id bigint, quality int")
    rows = [r for r in score_quality(docs, fit_quality(docs, labels)).collect() if r.held_out]
    assert sum((r.score >= 0.5) == (r.doc_id not in bad) for r in rows) >= 0.9 * len(rows)
    assert all(r.predicted == (r.score >= 0.7) for r in rows)


def test_page_blocks():
    page = "<body><p>a &amp; <b>b</b>c<br>d<p>e <!-- <p>no --><script>var t='</p>'</script></p><ul><li>f<li><a href='>'>g</a></ul>&lt;h"
    assert [b.text for b in page_blocks(page)] == ["a & bc d", "e", "f", "g", "<h"]


def test_page_blocks_lose_no_text():
    of = lambda page: [b.text for b in page_blocks(page)]
    assert of("<p>if <math><mi>x</mi><mo>+</mo><mn>2</mn></math> holds</p><p>b</p>") == ["if x+2 holds", "b"]
    assert of("<p>one <svg/> two</p><p>three<svg><text>no</text></svg></p>") == ["one two", "three"]
    assert of("<p title=don't>one</p><p>it's two</p><p a='>' b=\">\" c = x/y>three") == ["one", "it's two", "three"]
    assert of("<p>mid<script>no()</script>word</p>") == ["midword"]
    assert "sidebar" in page_blocks("<div class='a b c d e f g h i j k l m n o p sidebar'>x")[0].path[0]


def test_wording_tells_notices_from_the_article(spark):
    draw = random.Random(7)
    body = [invented(draw, "en", 40) for _ in range(5)]
    article = f"<div class='content'>{''.join(f'<p>{t}</p>' for t in body)}</div>"
    notice = "<p>We use cookies on this website to give you the best experience. Accept cookies</p>"
    pages = [(i, "u", f"<html><body><nav><ul><li><a>x</a></ul></nav><article><p>{invented(draw, 'en', 30)}</p></article></body></html>") for i in range(60)]
    pages = spark.createDataFrame([*pages, (100, "u", f"<body>{notice}{article}</body>"), (101, "u", f"<body>{article}<p>{body[0]}</p></body>")], "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages, fit_labeller(pages)).collect()}
    assert got[100] == " ".join(body) and got[101].startswith(" ".join(body))


def test_main_text(spark):
    draw = random.Random(2)
    rows = [(0, "u", None), (1, "u", ""), (2, "u", "<nav><a>x</a></nav>")]
    want = {0: "", 1: "", 2: ""}
    for i in range(3, 40):
        body = [invented(draw, "en", draw.randint(1, 60)) for _ in range(draw.randint(1, 9))]
        want[i] = " ".join(body)
        page = f"<html><head><title>{body[0]}</title></head><body><nav><ul><li><a>home</a><li><a>news</a></ul></nav><div class='post-content'>"
        page += "".join(f"<p>{t}</p>" for t in body) + "</div><div class='comments'><p>nice text</p></div><aside class='sidebar'><p>buy now</p></aside><footer>c</footer></body></html>"
        rows.append((i, "u", page))
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages, fit_labeller(pages)).collect()}
    assert sum(got[i] == want[i] for i in want) >= 0.95 * len(want)
    assert got.keys() == want.keys()


def test_neighbours(spark):
    draw = np.random.Generator(np.random.PCG64(1))
    x = draw.normal(size=(900, 16)) + 2 * draw.normal(size=(12, 16))[draw.integers(0, 12, 900)]
    x[100:300] = x[100]  # one common vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16), (2200, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    usable = vectors.where("vec_id < 2000").select("vec_id", F.col("embedding").alias("vector"))
    router = fit_router(usable, 5, partition_rows=100)
    assert router.probes < router.weights.shape[1]
    got = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, 5, router).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    norm, hits = np.sqrt((x * x).sum(1)), 0
    assert set(got) == set(range(0, 900, 50))
    for q in got:
        score = (x * x[q]).sum(1) / (norm * norm[q])
        score[q] = -2
        best = np.lexsort((np.arange(900), -score))[:5].tolist()
        hits += len(set(best) & set(got[q].values()))
        if 100 <= q < 300:
            assert [got[q][i] for i in range(1, 6)] == best
    assert hits >= 0.9 * 5 * len(got)


def test_drawn_rows(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "vec_id").repartition(7)
    first = rows.orderBy(F.xxhash64("vec_id")).limit(300).collect()
    assert drawn(rows, "vec_id", 300, 20_000).collect() == first
    assert drawn(rows, "vec_id", 30_000, 20_000).count() == 20_000


def test_empty_tables_and_rows_without_ids(spark):
    schema = "doc_id bigint, text string, lang string, score string, stratum string, n string"
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    pages, vectors = "page_id bigint, url string, html string", "vec_id bigint, embedding array<double>"
    none = spark.createDataFrame([], schema)
    assert identify_languages(none, fit_languages(none)).count() == 0
    assert score_quality(none, fit_quality(none, labels)).count() == 0
    assert extract_main_text(spark.createDataFrame([], pages), fit_labeller(spark.createDataFrame([], pages), layouts=9)).count() == 0
    assert nearest_neighbours(spark.createDataFrame([], vectors), F.lit(True)).count() == 0
    odd = spark.createDataFrame([(None, "some words", "en", "a", "b", "c"), (None, None, None, None, None, None), (4, "more words", "en", "a", "b", "c")] * 2, schema)
    known = spark.createDataFrame([(4, 1), (None, 1), (None, None)], labels.schema)
    assert [r.lang_pred for r in identify_languages(odd, fit_languages(odd)).collect()].count("en") == 4
    assert score_quality(odd, fit_quality(odd, known)).count() == 6
    two = spark.createDataFrame([(None, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [2.0, 0.0])], vectors)
    found = nearest_neighbours(two, F.col("vec_id") == 1).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [(1, 1, 3, 1.0), (1, 2, 2, 0.0)]
