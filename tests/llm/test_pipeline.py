"""Every stage of the corpus pipeline on rows with gaps, repeats and clashing column names."""

import random

import numpy as np
import pytest

import corpus_pipeline as pipeline
from tests.llm import brute

# The extra columns carry names that operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, print string, kept boolean, spans array<int>, n_bytes double, row string"
FILTERS = [stage for _, stage in pipeline.STAGES[:-1]]


def made_up_rows():
    """Texts invented for the test: plain ones, copies, shared passages and strings, rows without id, language or text."""
    draw = random.Random(3)
    # A passage of lines and a long string that several texts share.
    lines, string = "\n".join(brute.prose(draw, 6) for _ in range(4)), brute.prose(draw, 50)
    texts = [brute.prose(draw, 60) for _ in range(20)] + [None, "", "12 !? 34"]
    texts += [f"{brute.prose(draw, 30)}\n{lines}\n{brute.prose(draw, 30)}" for _ in range(3)] + [f"{brute.prose(draw, 40)} {string} {brute.prose(draw, 40)}" for _ in range(3)]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    return rows + [(100, texts[0], None), (None, texts[1], None), (None, brute.prose(draw, 50), None), rows[5], rows[5]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, lang, f"s{i}", len(t or ""), "p", None, [1], 0.5, "r") for i, t, lang in made_up_rows()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("stage", FILTERS)
def test_stages_return_documents(spark, docs, stage):
    got = stage(spark, docs, "")
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in docs.schema]
    rows = got.collect()
    assert rows and all((r.source, r.print, r.spans, r.n_bytes, r.row) == (f"s{r.doc_id}", "p", [1], 0.5, "r") for r in rows)
    assert all(r.text is None or r.n_chars == len(r.text) for r in rows)
    assert stage(spark, docs.where("false"), "").count() == 0


def test_documents_without_any_language_label_stay(spark, docs):
    got = sorted((r.doc_id or -1, r.text) for r in pipeline.known_language(spark, docs, "").collect())
    assert got == sorted((i or -1, t) for i, t, _ in made_up_rows() if t and any(c.isalpha() for c in t))


def test_language_stage_rejects_texts_between_languages(spark):
    draw = random.Random(5)
    word = {"en": "thing", "fr": "beauté"}
    rows = [(i, " ".join(word[lang] for _ in range(draw.randint(5, 20))), lang) for i in range(80) for lang in [draw.choice(["en", "fr"])]]
    docs = spark.createDataFrame(rows + [(500, "zzz qqq", None)], "doc_id bigint, text string, lang string")
    model = pipeline.fit_languages(docs)
    stay = lambda least: {r.doc_id for r in pipeline.in_known_language(docs, model, least).collect()}
    assert stay(0.0) == {r[0] for r in rows} | {500}
    assert stay(0.9) == {r[0] for r in rows}


def test_one_of_each_group_stays(spark, docs):
    got = [r.doc_id for r in pipeline.one_of_each_group(spark, docs, "").collect()]
    assert 0 in got and 100 not in got and got.count(5) == 3 and got.count(None) == 2


def test_passages_and_strings_are_cut_once(spark, docs):
    rows = {i: t for i, t, _ in made_up_rows() if i is not None and 20 <= i < 100}
    got = {r.doc_id: r.text for r in pipeline.without_repeated_passages(spark, docs.where("doc_id between 20 and 99"), "").collect()}
    assert got == brute.without_lines(rows.items())
    got = {r.doc_id: r.text for r in pipeline.without_repeated_strings(spark, docs.where("doc_id between 20 and 99"), "").collect()}
    assert got == {i: raw.decode() for i, (raw, _, _) in brute.repeats(rows.items(), 100).items()}


def test_sequences_hold_the_token_ids(spark, docs):
    sequences = {}
    for r in pipeline.packed_sequences(spark, docs, "").collect():
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, np.frombuffer(r.ids, np.uint32)))
    for pieces in sequences.values():
        pieces.sort(key=lambda p: p[0])
        ends = np.cumsum([length for _, length, _ in pieces])
        assert [at for at, _, _ in pieces] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert sum(int((ids == 0).sum()) for pieces in sequences.values() for _, _, ids in pieces) == docs.count()
    assert pipeline.packed_sequences(spark, docs.where("false"), "").count() == 0
