"""Main text of web pages by a recurrent labeller of their text blocks."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrflow.llm.layouts import made_page, texts_by_role
from ehrflow.llm.pageblocks import PageBlock, page_blocks
from ehrflow.llm.textfeatures import drawn

PATH_BUCKETS, WORD_BUCKETS, HIDDEN = 1024, 2048, 16
#: Pages whose texts fill the training layouts, and the number of layouts.
SAMPLE_PAGES, LAYOUTS = 200, 900
#: Blocks labelled at once; a longer page is still labelled in one piece.
BATCH_BLOCKS = 20_000
#: Blocks whose inputs are spelled out at once.
DENSE_BLOCKS = 2048


def bucket(name: str, size: int) -> int:
    return zlib.crc32(name.encode()) % size


def block_inputs(block: PageBlock, known: dict) -> list[int]:
    """Feature numbers of a block: its path, its nearest elements, all its words hashed, length and links."""
    key = block.path
    path = known.get(key)
    if path is None:
        names = {n for element in key for n in element}
        near = {f"near {n}" for element in key[-2:] for n in element}
        path = known[key] = [bucket(n, PATH_BUCKETS) for n in sorted(names | near)]
        if len(known) > 50_000:
            known.clear()
    words = {PATH_BUCKETS + bucket(w, WORD_BUCKETS) for w in set(block.text.lower().split())}
    numbers = PATH_BUCKETS + WORD_BUCKETS
    return [*path, *words, numbers + min(9, len(block.text).bit_length()), numbers + 10 + int(3 * block.linked)]


INPUTS = PATH_BUCKETS + WORD_BUCKETS + 14


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM over the blocks of a page with one output for each block."""

    def __init__(self, seed: int = 5) -> None:
        draw = np.random.Generator(np.random.PCG64(seed))
        self.w = {}
        for way in "fb":
            self.w[f"in_{way}"] = draw.normal(0, 0.1, (INPUTS, 4 * HIDDEN)).astype(np.float32)
            self.w[f"back_{way}"] = draw.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
            self.w[f"bias_{way}"] = np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)
        self.w["out"] = draw.normal(0, 0.2, 2 * HIDDEN).astype(np.float32)
        self.w["direct"] = np.zeros(INPUTS, np.float32)
        self.w["offset"] = np.zeros(1, np.float32)

    @staticmethod
    def padded(pages: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cell of each block, the mask of real cells, and the shape's backward order."""
        longest = max(map(len, pages))
        size = np.array([len(p) for p in pages])
        mask = np.arange(longest)[:, None] < size
        cells = np.array([t * len(pages) + i for i, p in enumerate(pages) for t in range(len(p))])
        # Reading backwards, each page starts at its own last block.
        turned = np.where(mask, size - 1 - np.arange(longest)[:, None], np.arange(longest)[:, None])
        return cells, mask, turned

    @staticmethod
    def dense(blocks: list[list[int]]) -> np.ndarray:
        """A row of inputs for each block; its words weigh as much together whether few or many."""
        out = np.zeros((len(blocks), INPUTS), np.float32)
        out[np.repeat(np.arange(len(blocks)), [len(b) for b in blocks]), [n for b in blocks for n in b]] = 1
        words = out[:, PATH_BUCKETS : PATH_BUCKETS + WORD_BUCKETS]
        words /= np.sqrt(np.maximum(1, words.sum(1, keepdims=True)))
        return out

    def run(self, pages: list[list[list[int]]], keep: bool = False):
        """Scores of all cells (position x page); with ``keep`` also what training needs."""
        cells, mask, turned = self.padded(pages)
        steps, n = mask.shape
        column = np.arange(n)
        blocks = [block for page in pages for block in page]
        weights = np.hstack([self.w["in_f"], self.w["in_b"], self.w["direct"][:, None]])
        into = np.zeros((steps * n, weights.shape[1]), np.float32)
        for at in range(0, len(blocks), DENSE_BLOCKS):
            into[cells[at : at + DENSE_BLOCKS]] = self.dense(blocks[at : at + DENSE_BLOCKS]) @ weights
        score = into[:, -1]
        states, held = {}, {}
        for k, way in enumerate("fb"):
            x = into[:, k * 4 * HIDDEN : (k + 1) * 4 * HIDDEN].reshape(steps, n, -1) + self.w[f"bias_{way}"]
            if way == "b":
                x = x[turned, column]
            h, c = np.zeros((steps + 1, n, HIDDEN), np.float32), np.zeros((steps + 1, n, HIDDEN), np.float32)
            gates = np.empty((steps, n, 4 * HIDDEN), np.float32)
            for t in range(steps):
                z = x[t] + h[t] @ self.w[f"back_{way}"]
                g = gates[t]
                g[:, : 3 * HIDDEN] = sigmoid(z[:, : 3 * HIDDEN])
                g[:, 3 * HIDDEN :] = np.tanh(z[:, 3 * HIDDEN :])
                i, f, o, new = (g[:, j * HIDDEN : (j + 1) * HIDDEN] for j in range(4))
                c[t + 1] = f * c[t] + i * new
                h[t + 1] = o * np.tanh(c[t + 1])
            states[way] = h[1:] if way == "f" else h[1:][turned, column]
            held[way] = (h, c, gates)
        both = np.concatenate([states["f"], states["b"]], 2)
        score = score.reshape(steps, n) + both @ self.w["out"] + self.w["offset"]
        return (score, mask, both, held, self.dense(blocks), cells, turned) if keep else (score, mask)

    def gradients(self, pages: list[list[list[int]]], labels: list[list[int]]) -> dict[str, np.ndarray]:
        score, mask, both, held, inputs, cells, turned = self.run(pages, keep=True)
        steps, n = mask.shape
        wanted = np.zeros((steps, n), np.float32)
        for i, page in enumerate(labels):
            wanted[: len(page), i] = page
        error = np.where(mask, sigmoid(score) - wanted, 0).astype(np.float32) / mask.sum()
        grad = {k: np.zeros_like(v) for k, v in self.w.items()}
        grad["out"], grad["offset"][0] = np.einsum("tn,tnh->h", error, both), error.sum()
        grad["direct"] = error.reshape(-1)[cells] @ inputs
        column = np.arange(n)
        for k, way in enumerate("fb"):
            h, c, gates = held[way]
            from_out = error[:, :, None] * self.w["out"][k * HIDDEN : (k + 1) * HIDDEN]
            if way == "b":
                from_out = from_out[turned, column]
            back, into = self.w[f"back_{way}"], np.zeros((steps, n, 4 * HIDDEN), np.float32)
            dh, dc = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
            for t in range(steps - 1, -1, -1):
                i, f, o, new = (gates[t][:, j * HIDDEN : (j + 1) * HIDDEN] for j in range(4))
                dh = dh + from_out[t]
                bent = np.tanh(c[t + 1])
                dc = dc + dh * o * (1 - bent**2)
                into[t] = np.hstack([dc * new * i * (1 - i), dc * c[t] * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new**2)])
                grad[f"back_{way}"] += h[t].T @ into[t]
                dh, dc = into[t] @ back.T, dc * f
            grad[f"bias_{way}"] = into.sum((0, 1))
            if way == "b":
                into = into[turned, column]
            grad[f"in_{way}"] = inputs.T @ into.reshape(-1, 4 * HIDDEN)[cells]
        return grad

    def fit(self, pages: list[list[list[int]]], labels: list[list[int]], rounds: int = 8, batch: int = 32, rate: float = 0.01, decay: float = 0.2) -> BlockLabeller:
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        order, draw, t = sorted(range(len(pages)), key=lambda i: len(pages[i])), random.Random(3), 0
        batches = [order[i : i + batch] for i in range(0, len(order), batch)]
        for _ in range(rounds):
            draw.shuffle(batches)
            for rows in batches:
                t += 1
                for k, g in self.gradients([pages[i] for i in rows], [labels[i] for i in rows]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g**2 - square[k])
                    self.w[k] *= 1 - rate * decay
                    self.w[k] -= rate * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.999**t)) + 1e-8)
        return self


def fit_labeller(pages: DataFrame, sample_pages: int = SAMPLE_PAGES, layouts: int = LAYOUTS) -> BlockLabeller:
    """Fit on layouts filled with the texts of at most ``sample_pages`` pages, picked by a hash of their id."""
    rows = drawn(pages.filter("html is not null").select("page_id", "html"), "page_id", sample_pages, pages.count()).collect()
    texts = texts_by_role([b for row in rows for b in page_blocks(row.html)])
    draw, known = random.Random(17), {}
    inputs, labels = [], []
    for _ in range(layouts):
        page, roles = made_page(draw, texts)
        blocks = page_blocks(page)
        if len(blocks) == len(roles):
            inputs.append([block_inputs(b, known) for b in blocks])
            labels.append(roles)
    return BlockLabeller().fit(inputs, labels)


def extract_main_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """The article of every page, its blocks joined by one blank.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` per row.  The
    whole page is read, and each block is judged with all blocks before and
    after it in view.  A null or empty page, or one without text, gives an
    empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            texts = [""] * batch.num_rows
            held: list[tuple[int, list[PageBlock]]] = []

            def label() -> None:
                held.sort(key=lambda x: len(x[1]))
                for i in range(0, len(held), 64):
                    some = held[i : i + 64]
                    score, _ = model.run([[block_inputs(b, known) for b in blocks] for _, blocks in some])
                    for column, (row, blocks) in enumerate(some):
                        texts[row] = " ".join(b.text for b, s in zip(blocks, score[:, column]) if s > 0)
                held.clear()

            waiting = 0
            for row, page in enumerate(batch.column(2)):
                blocks = page_blocks(page.as_py() or "")
                if blocks:
                    held.append((row, blocks))
                    waiting += len(blocks)
                if waiting > BATCH_BLOCKS:
                    label()
                    waiting = 0
            label()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), "html").mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
