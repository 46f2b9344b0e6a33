"""Language identification: the family first, then the languages within it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrflow.llm.textblocks import BLOCK_ROWS, text_blocks
from ehrflow.llm.textfeatures import feature_rows, gram_features, held_out, sampled

UNKNOWN = "und"
#: Texts with a lower score are as close to one language as to others.
LEAST_SCORE = 0.25
#: Documents per language that the model is fitted on.
SAMPLE_PER_LANGUAGE = 600
#: Families of closely related languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa ur",
}


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members.split()), language)


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; the last one is the offset.

    ``y`` holds -1 and 1; both classes weigh the same, whatever their sizes.
    Accelerated gradient descent, as the loss is smooth and convex.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (2 * 2 + penalty)  # rows have a length of at most the square root of 2
    for t in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        step = ahead - rate * (penalty * ahead - 2 * x.T @ (weight * y * slack))
        ahead = step + t / (t + 3) * (step - w)
        w = step
    return w


@dataclass
class Hierarchy:
    """Pairwise machines between families, and between the languages of each family."""

    families: list[str]
    members: dict[str, list[str]]
    machines: dict[tuple[str, str], np.ndarray]

    def choose(self, x: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each row the name that wins most pairs, ties by margin, and how sure its closest pair is."""
        if len(names) == 1:
            return np.zeros(len(x), np.int64), np.ones(len(x))
        wins, closest = np.zeros((len(x), len(names))), np.full((len(x), len(names)), np.inf)
        for i, j in combinations(range(len(names)), 2):
            w = self.machines[names[i], names[j]]
            margin = x @ w[:-1] + w[-1]
            for k, m in ((i, margin), (j, -margin)):
                wins[:, k] += (m > 0) + 0.001 * np.tanh(m)
                closest[:, k] = np.minimum(closest[:, k], m)
        best = wins.argmax(1)
        return best, 1 / (1 + np.exp(-4 * closest[np.arange(len(x)), best]))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.choose(x, [f"family:{f}" for f in self.families])
        language = np.empty(len(x), object)
        for i, name in enumerate(self.families):
            rows = np.flatnonzero(family == i)
            best, sure = self.choose(x[rows], self.members[name])
            language[rows] = np.array(self.members[name], object)[best]
            score[rows] *= sure
        return language, score


def fit_languages(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> Hierarchy | None:
    """Fit on about ``sample_per_language`` labelled documents of each language outside the held-out quarter."""
    rows = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & ~held_out() & F.col("text").rlike(r"\p{L}"))
    x, languages = feature_rows(sampled(rows, F.col("lang"), sample_per_language, seed=11), lambda: gram_features, F.col("lang"))
    if not languages:
        return None
    y = np.array(languages, object)
    members: dict[str, list[str]] = {}
    for name in sorted(set(languages)):
        members.setdefault(family_of(name), []).append(name)
    of = np.array([f"family:{family_of(name)}" for name in languages], object)
    machines = {}
    for names, label in [([f"family:{f}" for f in members], of), *((m, y) for m in members.values())]:
        for a, b in combinations(names, 2):
            rows_ab = (label == a) | (label == b)
            machines[a, b] = fit_svm(x[rows_ab], np.where(label[rows_ab] == a, 1, -1).astype(np.float32))
    return Hierarchy(list(members), members, machines)


def identify_languages(docs: DataFrame, model: Hierarchy | None) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (0 to 1) per
    row.  A text that is null or has no letter, and every text if no labelled
    document was there to learn from, is ``und`` with score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = pc.fill_null(pc.match_substring_regex(batch.column(2), r"\pL"), False).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(2), block_rows=BLOCK_ROWS):
                n = len(block.starts)
                language, score = model.predict(gram_features(block)) if model else (np.empty(n, object), np.zeros(n))
                known = letters[block.first : block.first + n] & (model is not None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, n), batch.column(1).slice(block.first, n), pa.array(np.where(known, language, UNKNOWN), pa.string()), pa.array(np.where(known, score, 0.0))],
                    names=["doc_id", "held_out", "lang_pred", "score"],
                )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_out().alias("held_out"), "text").mapInArrow(run, "doc_id bigint, held_out boolean, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: Hierarchy | None, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the model can tell, unchanged.

    Texts that are null or have no letter go, and so do those that score under
    ``least_score``, which lie between the languages.  Without a model every
    text with a letter stays.
    """
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stay = pc.fill_null(pc.match_substring_regex(batch.column(at), r"\pL"), False).to_numpy(zero_copy_only=False).copy()
            for block in text_blocks(batch.column(at), block_rows=BLOCK_ROWS) if model else ():
                stay[block.first : block.first + len(block.starts)] &= model.predict(gram_features(block))[1] >= least_score
            yield batch.filter(pa.array(stay))

    return docs.mapInArrow(run, docs.schema)
