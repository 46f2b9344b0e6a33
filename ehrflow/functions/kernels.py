"""NumPy kernels that run inside Spark tasks on Arrow batches.

They are the only per-row Python in the package: sequential SGD (which
has no set-based form), set intersections in blocks, steps of a random
walk, and the NMF row update with its partial products.  Each works on one batch or one group
whose size the calling operator bounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

#: Sets compared at once with others.
TILE_ROWS = 1024


def sgd_pass(weights: np.ndarray, rows, eta: float, mu: float, penalty: str = "l2") -> np.ndarray:
    """One pass of per-feature SGD over ``rows`` of (label, indices, values), in order.

    For each present feature j: w_j += eta * ((y - s) * x_j - 2 * mu * g(w_j)),
    s = sigmoid(w . x) with the current weights; g is w_j for 'l2' and
    |w_j| for 'abs'.  The margin is carried and corrected after each update
    instead of being recomputed, which is the same value up to rounding.
    """
    # Single numbers are read and changed much faster in a list than in an array.
    w, tanh = weights.tolist(), math.tanh
    for y, idx, val in rows:
        if idx is None or len(idx) == 0:
            continue
        pairs = list(zip(np.asarray(idx, dtype=np.int64).tolist(), np.asarray(val, dtype=np.float64).tolist()))
        # With half of the margin, 2 (y - s) is 2 y - 1 - tanh(half): one call, which can't overflow.
        half, sign = sum([w[j] * x for j, x in pairs]) / 2, 2.0 * y - 1.0
        for j, x in pairs:
            delta = eta / 2 * x * (sign - tanh(half))
            if mu:
                delta -= eta * 2.0 * mu * (abs(w[j]) if penalty == "abs" else w[j])
            w[j] += delta
            half += delta * x / 2
    weights[:] = w
    return weights


@dataclass
class ConceptSets:
    """Sets of numbers: ``items`` holds those of all sets, ascending within each, one set after another."""

    ids: np.ndarray
    sizes: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> ConceptSets:
        """The sets in the columns ``id`` and ``items``."""
        lists = table.column("items").combine_chunks()
        return cls(table.column("id").to_numpy(), np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy())

    def split(self, size: int) -> list[ConceptSets]:
        """The same sets in groups of at most ``size``."""
        ends = np.append(0, np.cumsum(self.sizes))
        cuts = [(a, min(a + size, len(self.ids))) for a in range(0, len(self.ids), size)]
        return [ConceptSets(self.ids[a:b], self.sizes[a:b], self.items[ends[a] : ends[b]]) for a, b in cuts]

    def take(self, rows: np.ndarray) -> ConceptSets:
        """The sets with these places."""
        sizes, starts = self.sizes[rows], (np.cumsum(self.sizes) - self.sizes)[rows]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return ConceptSets(self.ids[rows], sizes, self.items[np.repeat(starts, sizes) + within])

    def below(self, item: int) -> ConceptSets:
        """The sets without ``item`` and all greater ones."""
        kept = self.items < item
        ends = np.append(0, np.cumsum(kept))[np.append(0, np.cumsum(self.sizes))]
        return ConceptSets(self.ids, np.diff(ends), self.items[kept])


def shared_items(a: ConceptSets, b: ConceptSets) -> np.ndarray:
    """Number of items that each set of ``a`` shares with each of ``b``.

    Each item of ``b`` has a row that marks the sets holding it; the rows of a set's items add up to its counts.
    """
    kind = np.uint8 if min(a.sizes.max(), b.sizes.max()) < 256 else np.uint32
    known, place = np.unique(b.items, return_inverse=True)
    holders = np.zeros((len(known), len(b.ids)), kind)
    holders[place, np.repeat(np.arange(len(b.ids)), b.sizes)] = 1
    shared = np.zeros((len(a.ids), len(b.ids)), kind)
    if len(known):
        at = np.minimum(np.searchsorted(known, a.items), len(known) - 1)
        found = known[at] == a.items
        ends = np.append(0, np.cumsum(found))[np.append(0, np.cumsum(a.sizes))]
        at = at[found]
        for i, (start, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            np.add.reduce(holders[at[start:end]], axis=0, dtype=kind, out=shared[i])
    return shared


def jaccard_matrix(a: ConceptSets, b: ConceptSets) -> np.ndarray:
    """Similarity of each set of ``a`` to each of ``b``; empty sets are similar to none."""
    shared = shared_items(a, b).astype(np.float64)
    either = np.maximum(a.sizes, 1).astype(np.float64)[:, None] + b.sizes
    either -= shared
    return np.divide(shared, either, out=shared)


def item_marks(sets: ConceptSets) -> np.ndarray:
    """255 bits for each set: whether it holds an odd number of the items of each of 255 kinds.

    Two sets differ in at least as many items as their marks differ in bits.
    """
    marks = []
    for part in sets.split(TILE_ROWS):
        n = len(part.ids)
        held = np.bincount(np.repeat(np.arange(n), part.sizes) * 256 + part.items % 255, minlength=n * 256)
        marks.append(np.packbits((held & 1).astype(bool)).view(np.uint64).reshape(n, 4))
    return np.concatenate(marks)


def first_holders(sets: ConceptSets, least: float) -> dict[int, np.ndarray]:
    """By item the sets that hold it among their first items, one of which they share with any set of similarity ``least``."""
    # The small allowance keeps rounding from shortening the part that is searched.
    searched = sets.sizes - np.ceil(sets.sizes * least - 1e-6).astype(np.int64) + 1
    place = np.arange(len(sets.items)) - np.repeat(np.cumsum(sets.sizes) - sets.sizes, sets.sizes)
    first = place < np.repeat(searched, sets.sizes)
    items, rows = sets.items[first], np.repeat(np.arange(len(sets.ids)), sets.sizes)[first]
    order = np.argsort(items, kind="stable")
    known, starts = np.unique(items[order], return_index=True)
    return dict(zip(known.tolist(), np.split(rows[order], starts[1:])))


def similar_sets_between(a: ConceptSets, b: ConceptSets, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of one set of ``a`` and one of ``b`` that reach similarity ``least``, each once; also with the same sets as ``a`` and ``b``.

    Only sets that share one of their first items meet, and only those whose
    marks leave it possible that they are similar are compared item by item.
    """
    sides = [a] if a is b else [a, b]
    holders, marks = [first_holders(s, least) for s in sides], [item_marks(s) for s in sides]
    # Similar sets differ in no more items than the sum of these; more than 255 allow everything.
    room = [np.minimum(np.ceil(s.sizes * (1 - least) / (1 + least) + 1e-6), 256).astype(np.uint16) for s in sides]
    for item in holders[0].keys() & holders[-1].keys():
        p, q = holders[0][item], holders[-1][item]
        for m in range(0, len(p), TILE_ROWS // 8):
            left = p[m : m + TILE_ROWS // 8]
            for n in range(m if a is b else 0, len(q), TILE_ROWS):
                right = q[n : n + TILE_ROWS]
                differ = np.zeros((len(left), len(right)), np.uint8)
                for x, y in zip(marks[0][left].T, marks[-1][right].T):
                    differ += np.bitwise_count(x[:, None] ^ y)
                i, j = np.nonzero(differ <= room[0][left][:, None] + room[-1][right])
                if a is b:
                    i, j = i[left[i] < right[j]], j[left[i] < right[j]]
                if not len(i):
                    continue
                some, others = left[np.unique(i)], right[np.unique(j)]
                one, two = a.take(some), b.take(others)
                similarity = jaccard_matrix(one, two)
                found = similarity >= least
                if a is b:
                    found &= some[:, None] < others
                if found.any():
                    # A pair is told where its smallest shared item is searched and nowhere else.
                    found &= shared_items(one.below(item), two.below(item)) == 0
                i, j = np.nonzero(found)
                if len(i):
                    yield one.ids[i], two.ids[j], similarity[i, j]


def _walk_batch(batch: pa.RecordBatch, gain: np.ndarray, source: int, alpha: float):
    """Scores of a batch's patients from the concepts' gains; also each link's place and row, and links per row."""
    ids, lists = batch.column("vertex_id").to_numpy(), batch.column("places")
    places, counts = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    rows = np.repeat(np.arange(len(ids)), counts)
    return alpha * (ids == source) + np.bincount(rows, gain[places], len(ids)), places, rows, counts


def walk_to_patients(batches, gain: np.ndarray, source: int, alpha: float):
    """One step of a walk with restart, from concepts to the patients that hold them."""
    for batch in batches:
        score = _walk_batch(batch, gain, source, alpha)[0]
        yield pa.RecordBatch.from_arrays([batch.column("vertex_id"), pa.array(score)], names=["vertex_id", "score"])


def walk_to_concepts(batches, gain: np.ndarray, source: int, alpha: float):
    """Two steps: to the patients and on to their concepts, as one partial sum per concept and task."""
    total = np.zeros(len(gain))
    for batch in batches:
        score, places, rows, counts = _walk_batch(batch, gain, source, alpha)
        total += np.bincount(places, ((1.0 - alpha) * score / np.maximum(counts, 1))[rows], len(gain))
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["place", "x"])


def _flatten(pdf: pd.DataFrame):
    lengths = np.fromiter((len(x) for x in pdf["indices"]), dtype=np.int64, count=len(pdf))
    rows = np.repeat(np.arange(len(pdf)), lengths)
    idx = np.concatenate([np.asarray(x, dtype=np.int64) for x in pdf["indices"]]) if lengths.sum() else np.zeros(0, np.int64)
    val = np.concatenate([np.asarray(x, dtype=np.float64) for x in pdf["values"]]) if lengths.sum() else np.zeros(0)
    return rows, idx, val


def _factored(batches, steps, eps: float):
    """Per batch its links' rows, columns and values, and W after W <- W * (V H^T) / (W H H^T + eps) for each H of ``steps``."""
    for batch in batches:
        lists = batch.column("indices")
        rows = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        idx, val = lists.flatten().to_numpy(), batch.column("values").flatten().to_numpy()
        w = batch.column("w").flatten().to_numpy().reshape(batch.num_rows, -1)
        for h in steps:
            vht = np.stack([np.bincount(rows, val * part[idx], batch.num_rows) for part in h], axis=1)
            w = w * vht / (w @ (h @ h.T) + eps)
        yield batch, rows, idx, val, w


def nmf_rows(batches, steps, eps: float):
    """The rows of V with their W brought up to date."""
    for batch, _, _, _, w in _factored(batches, steps, eps):
        offsets = np.arange(len(w) + 1, dtype=np.int32) * w.shape[1]
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(w.ravel()))
        yield batch.set_column(batch.schema.get_field_index("w"), "w", lists)


def nmf_products(batches, steps, eps: float):
    """One task's part of W^T V (columns j >= 0) and W^T W (columns -1 .. -k) as (i, j, x), W brought up to date."""
    k, d = steps[-1].shape
    wtv, wtw = np.zeros((k, d)), np.zeros((k, k))
    for _, rows, idx, val, w in _factored(batches, steps, eps):
        wtv += np.stack([np.bincount(idx, part[rows] * val, d) for part in w.T])
        wtw += w.T @ w
    i, j = np.nonzero(wtv)
    m, n = np.indices((k, k)).reshape(2, -1)
    columns = [np.concatenate([i, m]).astype(np.int32), np.concatenate([j, -n - 1]).astype(np.int32), np.concatenate([wtv[i, j], wtw.ravel()])]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["i", "j", "x"])


def nmf_residual(batches, h: np.ndarray):
    """Per batch, the sum over its rows of ||v - w H||^2 with absent entries of v as 0."""
    hht = h @ h.T
    for pdf in batches:
        if pdf.empty:
            continue
        w = np.vstack([np.asarray(x, dtype=np.float64) for x in pdf["w"]])
        rows, idx, val = _flatten(pdf)
        # ||v||^2 - 2 v . (w H) + w H H^T w^T, touching only the present entries of v
        cross = np.sum(val * np.einsum("rk,kr->r", w[rows], h[:, idx]))
        quad = np.einsum("rk,kl,rl->", w, hht, w)
        yield pd.DataFrame({"r": [float(np.sum(val * val) - 2.0 * cross + quad)]})
