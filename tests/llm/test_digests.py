"""Fingerprints, manifest and whitening against plain versions, on made-up rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ehrflow.llm import manifest
from ehrflow.llm.fingerprints import BITS, document_fingerprints, edit_response, near_fingerprints
from ehrflow.llm.whitening import Centre, whitened_vectors
from tests.llm import brute

# The extra columns carry names that operators use themselves.
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, at string, tree string, digest string, range string, other string"


def made_up_rows(count=90):
    """Texts invented for the test, with copies, edited copies, odd texts, a long one and ids out of order."""
    draw = random.Random(12)
    base = brute.prose(draw, 300)
    texts = [None, "", " ", "Ä ß 漢字 é", "One", "one", base, base, base + " more", brute.prose(draw, 60_000)]
    texts += [brute.prose(draw, draw.randint(1, 80)).title() for _ in range(count - len(texts))]
    ids = draw.sample(range(-100, 5000), count)
    return [(i, t, draw.choice(["en", "en", "en", "de", None, "", "É"]), "s" if i % 5 else None, len(t or "") or None) for i, t in zip(ids, texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "a", "t", "d", "r", "o") for row in made_up_rows()], DOCS).repartition(5)


def bits(fingerprint):
    return int(fingerprint, 16)


def test_edit_response(docs):
    ordered = sorted(made_up_rows(), reverse=True)
    texts = [row[1] or "" for row in ordered]
    got = {r.doc_id: r for r in edit_response(docs).collect()}
    assert len(got) == len(ordered)
    for (doc_id, *_), text, after in zip(ordered, texts, texts[1:] + texts[:1]):
        half, row = len(text) // 2, got[doc_id]
        edited = text[: len(text) - half] + after[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    after = dict(zip([row[0] for row in ordered], [*ordered[1:], ordered[0]]))
    for doc_id, row in got.items():
        other = got[after[doc_id][0]].fingerprint
        assert row.near_next == 1 - (bits(row.fingerprint) ^ bits(other)).bit_count() / BITS
        assert row.near_edited == 1 - (bits(row.fingerprint) ^ bits(row.edited_fingerprint)).bit_count() / BITS
    long = [r for r in got.values() if r.n_chars > 200]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long]) + 0.05


def test_equal_texts_have_equal_fingerprints_wherever_they_stand(docs):
    alone = {r.doc_id: r.fingerprint for r in document_fingerprints(docs.repartition(40)).collect()}
    together = {r.doc_id: r.fingerprint for r in edit_response(docs).collect()}
    assert alone == together
    texts = {i: (t or "").translate(brute.FOLD).split() for i, t, *_ in made_up_rows()}
    first = {}
    for i, words in texts.items():
        assert first.setdefault(" ".join(words), alone[i]) == alone[i]


@pytest.mark.parametrize("radius,matched", [(0, 1), (3, 1), (6, 2), (20, 1)])
def test_near_fingerprints(spark, radius, matched):
    draw = random.Random(radius)
    prints = [draw.getrandbits(BITS) for _ in range(30)]
    for _ in range(300):
        value = draw.choice(prints[:30])
        for bit in draw.sample(range(BITS), draw.randint(0, radius + 2)):
            value ^= 1 << bit
        prints.append(value)
    prints += prints[:40]
    rows = spark.createDataFrame([(i, f"{p:032x}") for i, p in enumerate(prints)] + [(0, None), (None, f"{prints[0]:032x}")], "doc_id bigint, fingerprint string")
    got = [tuple(r) for r in near_fingerprints(rows, F.col("doc_id") % 7 == 0, radius, matched).collect()]
    counts = {p: prints.count(p) + (p == prints[0]) for p in prints}
    want = {(f"{q:032x}", f"{p:032x}", (p ^ q).bit_count(), n) for q in set(prints[::7]) for p, n in counts.items() if (p ^ q).bit_count() <= radius}
    assert len(got) == len(want) and set(got) == want


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_manifest(rows, seen):
    """Proofs of all rows (by id), folded one node at a time."""
    mark = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda row, text: sha("".join(map(mark, (row[0], row[3], row[2], row[4], text))))

    def fold(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([sha("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
        return levels

    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = [fold([leaf(r, r[1]) for r in groups[n]]) for n in names]
    top = fold([t[-1][0] for t in trees])
    out = {}
    for place, (name, tree) in enumerate(zip(names, trees)):
        for at, row in enumerate(groups[name]):
            node, proof = leaf(row, seen(row)), ""
            for levels, i in ((tree, at), (top, place)):
                for level in levels[:-1]:
                    low = i // 8 * 8
                    proof += "".join(level[low:i] + level[i + 1 : low + 8])
                    node = sha("".join(level[low:i]) + node + "".join(level[i + 1 : low + 8]))
                    i //= 8
            out[row[0]] = (tree[0][at], tree[-1][0], top[-1][0], sha(proof), node, node == top[-1][0])
    return out


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest(docs, monkeypatch, levels):
    # Low blocks make several tiers of the few rows.
    monkeypatch.setattr(manifest, "LEVELS", levels)
    changes = {"text": F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text"))}
    got = manifest.dataset_manifest(docs, changes).collect()
    want = plain_manifest(made_up_rows(), lambda r: r[1].upper() if r[1] and r[0] % 2 == 0 else r[1])
    assert len(got) == len(want) and {r.doc_id: tuple(r)[1:7] for r in got} == want
    for row in got:
        # Only changed rows make a version, and its last copied node is its root.
        assert row.verified == (row.copied is None) and (row.copied is None or row.copied[-1] == row.folded_root)


def test_manifest_of_odd_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert manifest.dataset_manifest(none).count() == 0
    one = spark.createDataFrame([(1, "t", "en", None, 1)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    row = manifest.dataset_manifest(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == sha("")
    same = one.unionByName(one).unionByName(one.withColumn("doc_id", F.lit(None).cast("bigint")))
    assert [r.verified for r in manifest.dataset_manifest(same).collect()] == [True] * 3


@pytest.mark.parametrize("fit_weight", ["counts", "one"])
def test_whitening(spark, fit_weight):
    draw = np.random.Generator(np.random.PCG64(5))
    x = draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))
    x[100:220] = x[100]  # a common vector
    odd = [(900, None), (901, []), (902, [1.0]), (903, [float("nan")] * 6), (904, [None] * 6), (905, [float("inf")] * 6), (906, [1e300] * 6), (None, x[0].tolist())]
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)] + [(*o, "x") for o in odd], "vec_id bigint, embedding array<double>, x string")
    whole = np.vstack([np.floor(64 * x).astype(np.int64) + 1_000_000, np.floor(64 * x[:1]).astype(np.int64) + 1_000_000])
    fit = np.unique(whole, axis=0) if fit_weight == "one" else whole
    n, total = len(fit), fit.sum(0)
    variance, axes = np.linalg.eigh(np.cov((fit - total / n).T, bias=True))
    want = (whole - total / n) @ axes[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    got = whitened_vectors(rows.repartition(4), 4, fit_weight).collect()
    assert len(got) == 301 * 4
    for component in range(1, 5):
        mine = sorted((r for r in got if r.component == component), key=lambda r: (r.vec_id is None, r.vec_id))
        values = np.array([r.whitened for r in mine])
        assert min(np.abs(values - s * want[:, component - 1]).max() for s in (1, -1)) < 1e-9
        assert {r.n for r in mine} == {n} and all(r.identity_error < 1e-9 for r in mine)
        assert [r.deviation for r in mine] == ((n * whole - total) ** 2).sum(1).tolist()
        assert all(abs(r.explained / (variance[-component] / variance.sum()) - 1) < 1e-9 for r in mine)


def test_whitening_without_variance(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whitened_vectors(spark.createDataFrame([], schema)).count() == 0
    assert whitened_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    flat = whitened_vectors(spark.createDataFrame([(i, [float(i), 2.0, 2.0 * i]) for i in range(5)], schema)).collect()
    assert {r.component for r in flat} == {1} and len(flat) == 5


def test_deviations_beyond_long_numbers():
    x = np.array([[0, 0], [2**40, 1]])
    assert Centre(2, [2**40, 1]).deviations(x) == [None, None]
    assert Centre(2, [2**31, 1]).deviations(np.array([[0, 0], [2**31, 1]])) == [2**62 + 1] * 2
    assert Centre(2**30, [2**69, 0]).deviations(np.array([[2**39, 1]])) == [2**60]
