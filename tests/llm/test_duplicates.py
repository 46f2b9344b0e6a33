"""Duplicate removal against brute-force versions, on made-up rows."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ehrflow.llm import maximal, neardup, repeats
from ehrflow.llm.exact import exact_groups
from ehrflow.llm.lines import without_repeated_lines
from ehrflow.llm.neardup import near_duplicates
from ehrflow.llm.repeats import repeated_bytes
from ehrflow.llm.spans import cut_spans, keyed
from tests.llm import brute

SCHEMA = "doc_id bigint, text string, source string, print string, spans string"


def rows_with_copies():
    """Texts invented for the test: copies, edited copies, shared passages, and odd texts."""
    draw = random.Random(4)
    passage = brute.prose(draw, 40)
    base = brute.prose(draw, 120)
    texts = [None, "", " ", "\n\n\n", "a", "A", "Ä ä", "a" * 700, "ab" * 400, "x y z", "X Y z", base, base.upper(), base]
    for _ in range(60):
        words = base.split()
        for _ in range(draw.randint(0, 9)):
            words[draw.randrange(len(words))] = f"new{draw.random()}"
        texts.append(" ".join(words))
    for _ in range(20):
        texts.append(f"{brute.prose(draw, draw.randint(3, 60))}\n{passage}\nline\n{brute.prose(draw, 30)} é")
        texts.append("one line\nsecond line\nthird line\n" + brute.prose(draw, 8) + "\nlast\none line\nsecond line\nthird line")
    texts.append(" ".join(brute.prose(draw, 5000) for _ in range(3)))
    ids = draw.sample(range(-50, 10_000), len(texts))
    return list(zip(ids, texts))


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns carry names that operators use themselves.
    return spark.createDataFrame([(i, t, "s", "p", "x") for i, t in rows_with_copies()], SCHEMA).repartition(3)


@pytest.mark.parametrize("keep,choose", [("largest", max), ("smallest", min)])
@pytest.mark.parametrize("crowd_rows", [2, 1000])
def test_exact_groups(docs, keep, choose, crowd_rows):
    groups = {}
    for i, text in rows_with_copies():
        groups.setdefault((text or "").translate(brute.FOLD), []).append(i)
    want = {i: (choose(ids), len(ids), i == choose(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    got = {r.doc_id: tuple(r)[1:] for r in exact_groups(docs, keep, crowd_rows=crowd_rows).collect()}
    assert got == want


def test_exact_groups_keeps_one_of_repeated_rows(spark):
    same = spark.createDataFrame([(1, "t"), (1, "T"), (None, "t")], "doc_id bigint, text string")
    assert sorted(r.kept for r in exact_groups(same).collect()) == [False, False, True]


def test_repeated_lines(docs):
    got = {r.doc_id: r.text for r in without_repeated_lines(docs.select("doc_id", "text", "source")).collect()}
    assert got == brute.without_lines(rows_with_copies())


@pytest.mark.parametrize("crowd_rows", [1, 4000])
def test_repeated_bytes(docs, monkeypatch, crowd_rows):
    monkeypatch.setattr(repeats, "CROWD_ROWS", crowd_rows)
    own = keyed(docs)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in cut_spans(own, repeated_bytes(own, 100)).collect()}
    assert got == brute.repeats(rows_with_copies(), 100)


@pytest.mark.parametrize("crowd_rows", [1, 4000])
def test_repeated_bytes_of_repeated_rows(spark, monkeypatch, crowd_rows):
    """Neither of two equal rows comes first, so both keep their text; a later document loses what it shares."""
    monkeypatch.setattr(repeats, "CROWD_ROWS", crowd_rows)
    draw = random.Random(8)
    a, b, c = (brute.prose(draw, 30) for _ in range(3))
    rows = [(1, a + b), (1, a + b), (2, c + b), (None, None)]
    own = keyed(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in cut_spans(own, repeated_bytes(own)).collect())
    assert got == [(0, ""), (1, a + b), (1, a + b), (2, brute.repeats([(1, a + b), (2, c + b)], 100)[2][0].decode())]


def test_maximal_repeats():
    """All groups of rows that share enough around their core, each as wide as it goes."""
    draw = random.Random(3)
    rows = [tuple("".join(draw.choice("ab") for _ in range(draw.randint(0, 6))).encode() for _ in range(2)) for _ in range(60)]
    need, groups = 5, np.sort(np.array([draw.randrange(3) for _ in rows]))
    common = lambda texts: len(os.path.commonprefix(texts))
    want = set()
    for l in range(7):
        for r in range(max(0, need - l), 7):
            shared = defaultdict(set)
            for i, (left, right) in enumerate(rows):
                if len(left) >= l and len(right) >= r:
                    shared[groups[i], left[:l], right[:r]].add(i)
            for same in shared.values():
                if len(same) > 1 and (common([rows[i][0] for i in same]), common([rows[i][1] for i in same])) == (l, r):
                    want.add((tuple(sorted(same)), l, r))
    sides = [maximal.padded(pa.array([row[side] for row in rows], pa.binary()), 6) for side in (0, 1)]
    got = [(tuple(sorted(members.tolist())), int(l), int(r)) for members, l, r in maximal.maximal_repeats(groups, *sides, need)]
    assert len(got) == len(set(got)) and set(got) == want


def test_frequent_core_spreads_over_tasks(spark, monkeypatch):
    """A phrase in many different surroundings does not gather in one task."""
    monkeypatch.setattr(repeats, "CROWD_ROWS", 50)
    draw = random.Random(5)
    phrase = " this invented notice stands in every document and is shorter than the limit of bytes "
    docs = keyed(spark.createDataFrame([(i, brute.prose(draw, 30) + phrase + brute.prose(draw, 30)) for i in range(1000)], "doc_id bigint, text string"))
    marks = repeats.marked_segments(docs, 100)
    rows = repeats.surroundings(docs, marks, 100)
    top = rows.groupBy("core").count().agg({"count": "max"}).first()[0]
    assert top > 500
    windows = repeats.crowded_windows(rows.selectExpr("*", "20 as parts"), 100)
    assert windows.groupBy("core", "gram", "n", "left", "right", "part").count().agg({"count": "max"}).first()[0] < 50


@pytest.mark.parametrize("size,part", [(4, 1500), (5, 1500), (5, 3)])
def test_near_duplicates(docs, monkeypatch, size, part):
    # Small parts cut the lists of the few rows.
    monkeypatch.setattr(neardup, "LIST_PART", part)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size).collect()}
    assert got == brute.components(rows_with_copies(), size)


def test_rows_compared_grow_with_a_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(neardup, "LIST_PART", 10)
    size = lambda n: spark.range(n).selectExpr("id as doc_id", "0 as list", "7L as key", f"{n}L as size", "if(id < 5, id, 5L) as label")
    for turn in (neardup.neighbouring_parts, neardup.differing_members):
        few, many = (turn(size(n)).count() for n in (200, 400))
        assert many <= 2.2 * few


def test_empty_tables(spark, docs):
    none = docs.where("false")
    own = keyed(none)
    assert exact_groups(none).count() == 0
    assert without_repeated_lines(none.select("doc_id", "text")).count() == 0
    assert cut_spans(own, repeated_bytes(own)).count() == 0
    assert near_duplicates(none).count() == 0
