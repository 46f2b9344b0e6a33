"""Text columns of Arrow batches as NumPy byte blocks.

Kernels that run inside tasks work on whole blocks of documents at once.
A block holds complete documents of about ``BLOCK_BYTES``; only a single
document that is longer than that makes a larger one, so memory is bound
by the longest document rather than by the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
#: Most documents in a block whose kernels keep a row of features for each.
BLOCK_ROWS = 512
#: Odd multiplier of the polynomial fingerprints; its inverse modulo 2**64 exists.
BASE = 0x9E3779B97F4A7C15


@dataclass
class Block:
    """Documents ``first .. first + len(starts)`` of a batch, end to end in ``data``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES, block_rows: int = 1 << 20) -> Iterator[Block]:
    """Cut a string column into blocks; nulls count as empty texts."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    if n == 0:
        return
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + block_bytes, "right")) - 1)
        end = min(end, row + block_rows)
        low = at[row]
        yield Block(row, raw[low : at[end]], at[row:end] - low, at[row + 1 : end + 1] - low)
        row = end


def fold_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case the bytes A-Z and leave every other byte alone."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)


class Fingerprints:
    """64-bit polynomial fingerprints of byte ranges of a block.

    Equal strings get equal values wherever they stand.  Each byte is
    replaced by a random 64-bit number first, so different strings share a
    value with a chance of about 2**-60.
    """

    def __init__(self, seed: int = 20240229) -> None:
        self.table = np.random.Generator(np.random.PCG64(seed)).integers(1, 2**63, 256).astype(np.uint64) | np.uint64(1)
        self.powers = np.ones(1, np.uint64)
        self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = 1 << int(n).bit_length()
            for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Prefix sums from which ``ranges`` reads off any range."""
        self._grow(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.table[data] * self.powers[: len(data)], out=out[1:])
        return out

    def ranges(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (sums[ends] - sums[starts]) * self.inverses[starts]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order and low bits look random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_prints(block: Block, prints: Fingerprints) -> tuple[np.ndarray, np.ndarray]:
    """A print of every word of a block, the case of A-Z aside, and the number of its document."""
    data = fold_ascii(block.data)
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = (data == 32) | (data >= 9) & (data <= 13)
    opens = ~gap[:-1]
    opens[1:] &= gap[:-2]
    some = block.starts[block.starts < block.ends]
    opens[some] = ~gap[some]
    start = np.flatnonzero(opens)
    row = np.searchsorted(block.ends, start, "right")
    next_gap = np.flatnonzero(gap)
    end = np.minimum(next_gap[np.searchsorted(next_gap, start)], block.ends[row])
    return mix(prints.ranges(prints.sums(data), start, end)), row


def runs_to_index(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i] .. starts[i] + counts[i] - 1`` for every i, in order."""
    total = int(counts.sum())
    shift = np.cumsum(counts) - counts
    return np.repeat(starts - shift, counts) + np.arange(total)


def binary_column(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A binary or string column over one buffer; ``offsets`` in bytes."""
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
