"""Nearest neighbours by learned partitions of the vector space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ehrflow.llm.textfeatures import drawn
from ehrflow.sources.tables import written

#: Vectors that the partitions are learned on; every vector is indexed.
SAMPLE = 6000
#: Vectors to a partition, as far as the sample can tell so many partitions apart.
PARTITION_ROWS = 4000
SAMPLE_PER_PARTITION = 60
#: Neighbours of each sampled vector in the graph that is cut.
GRAPH_DEGREE = 10
#: Share of the sample's true neighbours that the searched partitions must hold.
COVERAGE = 0.97
#: Vectors compared with a partition's queries in one task.
BLOCK_ROWS = 8000
CHUNK = 256


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def neighbour_graph(x: np.ndarray, degree: int) -> np.ndarray:
    """The ``degree`` nearest other rows of each row of unit vectors."""
    out = []
    for at in range(0, len(x), CHUNK):
        near = x[at : at + CHUNK] @ x.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -2
        out.append(np.argpartition(-near, min(degree, len(x) - 1) - 1, axis=1)[:, :degree])
    return np.concatenate(out)


def fill_evenly(gain: np.ndarray, room: int) -> np.ndarray:
    """Give every row the part it gains most from, no part more than ``room`` rows; large gains choose first."""
    part, left = np.full(len(gain), -1), np.full(gain.shape[1], room)
    for cell in np.argsort(-gain, axis=None, kind="stable"):
        row, to = divmod(int(cell), gain.shape[1])
        if part[row] < 0 and left[to]:
            part[row] = to
            left[to] -= 1
    return part


def cut_graph(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 8) -> np.ndarray:
    """Split the neighbour graph into even parts with few edges between them.

    Parts grow from rows that lie apart; then rows move, again and again, to
    the part that holds most of their neighbours, while all parts stay even.
    """
    seeds, nearest = [0], x @ x[0]
    while len(seeds) < parts:
        seeds.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, x @ x[seeds[-1]])
    room = -(-len(x) // parts)
    part = fill_evenly(x @ x[seeds].T, room)
    for _ in range(rounds):
        edges = np.zeros((len(x), parts))
        np.add.at(edges, (np.repeat(np.arange(len(x)), graph.shape[1]), part[graph].reshape(-1)), 1.0)
        np.add.at(edges, (graph.reshape(-1), np.repeat(part, graph.shape[1])), 1.0)
        centres = np.stack([x[part == p].mean(0) for p in range(parts)])
        part = fill_evenly(edges + x @ centres.T, room)
    return part


@dataclass
class Router:
    """A linear classifier from unit vectors to partitions, and how many of them a query searches."""

    weights: np.ndarray
    probes: int
    size: int

    def rank(self, x: np.ndarray) -> np.ndarray:
        """Partitions from the most to the least probable."""
        return np.argsort(-(x @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def fit_classifier(x: np.ndarray, part: np.ndarray, parts: int, steps: int = 200) -> np.ndarray:
    """Softmax regression by accelerated gradient descent."""
    x = np.hstack([x, np.ones((len(x), 1))])
    wanted = np.eye(parts)[part]
    w = ahead = np.zeros((x.shape[1], parts))
    for t in range(steps):
        z = x @ ahead
        z = np.exp(z - z.max(1, keepdims=True))
        step = ahead - 4.0 * (x.T @ (z / z.sum(1, keepdims=True) - wanted) / len(x) + 1e-5 * ahead)
        ahead = step + t / (t + 3) * (step - w)
        w = step
    return w


def fit_router(vectors: DataFrame, k: int, sample: int = SAMPLE, partition_rows: int = PARTITION_ROWS, coverage: float = COVERAGE) -> Router | None:
    """Learn partitions on at most ``sample`` vectors, picked by a hash of the id."""
    total = vectors.count()
    rows = drawn(vectors.select("vec_id", "vector"), "vec_id", sample, total).toArrow().column("vector").to_pylist()
    if not rows:
        return None
    sizes = np.bincount([len(r) for r in rows])
    x = unit(np.array([r for r in rows if len(r) == sizes.argmax()], np.float64))
    parts = max(1, min(-(-total // partition_rows), len(x) // SAMPLE_PER_PARTITION))
    if parts == 1:
        return Router(np.zeros((x.shape[1] + 1, 1)), 1, x.shape[1])
    graph = neighbour_graph(x, GRAPH_DEGREE)
    router = Router(fit_classifier(x, cut_graph(x, graph, parts), parts), parts, x.shape[1])
    # A partition holds what the classifier puts there; count how far down a row's list its neighbours are.
    ranked = router.rank(x)
    place = np.argsort(ranked, axis=1)
    depth = np.sort(place[np.arange(len(x))[:, None], ranked[graph[:, :k], 0]], axis=None)
    router.probes = int(depth[min(len(depth) - 1, int(coverage * len(depth)))]) + 1
    return router


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all are zero."""
    broken = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vector.isNotNull() & ~broken & F.exists(vector, lambda v: v != 0)


NO_NEIGHBOURS = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}).empty_table()


def best_in_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest rows of each query, by cosine in double precision and then by id."""
    matrix = lambda t, name: np.array(t.column(name).combine_chunks().flatten()).reshape(len(t), -1).astype(np.float64)
    if not len(queries) or not len(rows):
        return NO_NEIGHBOURS
    ids, x = rows.column("vec_id").to_numpy(), matrix(rows, "vector")
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    # Of equal vectors only the k + 1 smallest ids can be an answer, one of them being the query itself.
    _, same = np.unique(np.ascontiguousarray(x).view(f"V{x.shape[1] * 8}")[:, 0], return_inverse=True)
    order = np.argsort(same, kind="stable")
    count = np.bincount(same)
    place = np.arange(len(x)) - np.repeat(np.cumsum(count) - count, count)
    keep = np.sort(order[place <= k])
    ids, x = ids[keep], x[keep]
    norm = np.sqrt((x * x).sum(1))
    asked, q = queries.column("query_id").to_numpy(), matrix(queries, "wanted")
    q_norm = np.sqrt((q * q).sum(1))
    found: list[tuple] = []
    for at in range(0, len(q), CHUNK):
        near = (q[at : at + CHUNK] @ x.T) / norm
        near[asked[at : at + CHUNK, None] == ids] = -np.inf
        take = min(k, near.shape[1])
        least = np.partition(near, near.shape[1] - take, axis=1)[:, near.shape[1] - take]
        # All that rounding could put among the best are measured again, pair by pair.
        i, j = np.nonzero((near >= least[:, None] - 1e-9 * q_norm[at : at + CHUNK, None]) & np.isfinite(near))
        score = (q[at + i] * x[j]).sum(1) / (q_norm[at + i] * norm[j])
        order = np.lexsort((ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        best = np.arange(len(i)) - np.searchsorted(i, i) < k
        found.append((asked[at + i[best]], ids[j[best]], score[best]))
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, router: Router | None = None) -> DataFrame:
    """The ``k`` nearest vectors of every row for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  Every usable vector is in
    the index, in its most probable partition; a query searches the
    partitions that are most probable for it, and what it finds there is
    ranked by exact cosine, ties by smaller id.  Null or zero vectors, those
    with null or non-finite components and those of another length than most
    take no part.  Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    router = router or fit_router(rows, k)
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if router is None:
        return vectors.sparkSession.createDataFrame([], result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).flatten()).reshape(batch.num_rows, router.size)
            ranked = router.rank(unit(x))[:, : router.probes].astype(np.int32)
            offsets = np.arange(len(x) + 1, dtype=np.int32) * ranked.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(ranked.reshape(-1)))], names=["vec_id", "vector", "asks", "parts"])

    routed = written(rows.filter(F.size("vector") == router.size).mapInArrow(run, "vec_id bigint, vector array<double>, asks boolean, parts array<int>"), "routed-vectors")
    # One row for each partition, of which there are at most SAMPLE / SAMPLE_PER_PARTITION.
    blocks = routed.groupBy(F.col("parts")[0].alias("part")).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = F.broadcast(blocks)
    stored = routed.select("vec_id", "vector", F.col("parts")[0].alias("part")).join(blocks, "part").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    asked = routed.filter("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("wanted"), F.explode("parts").alias("part")).join(blocks, "part")
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return best_in_block(queries, candidates, k)

    near = (
        asked.select("part", "block", "query_id", "wanted").groupBy("part", "block")
        .cogroup(stored.select("part", "block", "vec_id", "vector").groupBy("part", "block"))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
