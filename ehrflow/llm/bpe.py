"""Byte-level BPE encoding and decoding of whole text columns.

A text is split into words by the vocabulary's pre-tokenisation rule and
every distinct word is encoded once.  Distinct words are inserted into a
trie (a sorted list read depth first); each trie node carries the last
token of its prefix's encoding, so a prefix that many words share is
encoded once.  That is enough to encode exactly: a token sequence is the
BPE encoding of its text if and only if each neighbouring pair is, and
for every prefix only one last token fits.
"""

from __future__ import annotations

import gc
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ehrflow.llm.textblocks import Block, Fingerprints, binary_column, runs_to_index, text_blocks

LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3
#: Distinct words kept encoded in one task; beyond it the table starts anew.
WORD_TABLE = 1_000_000
#: Bytes at the end of a prefix by which its possible last tokens are looked up.
TAIL = 4

ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, ids binary, decoded string"


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merge ranks and special tokens of a ``tokenizers`` JSON text."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        symbols = byte_symbols()
        raw = lambda s: bytes(symbols[c] for c in s)
        self.ids = {raw(s): i for s, i in spec["model"]["vocab"].items()}
        self.bytes = {i: b for b, i in self.ids.items()}
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.bytes |= {i: b for b, i in self.special.items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (raw(s) for s in (pair.split(" ") if isinstance(pair, str) else pair))
            a, b = self.ids[left], self.ids[right]
            self.merges[a, b] = rank
            self.parts.setdefault(self.ids[left + right], (rank, a, b))
        #: Lengths over TAIL of the tokens that end in given TAIL bytes.
        self.long_lengths: dict[bytes, set[int]] = {}
        for token in self.ids:
            if len(token) > TAIL:
                self.long_lengths.setdefault(token[-TAIL:], set()).add(len(token))
        self.endings: dict[bytes, list[tuple[int, int | None]]] = {}
        self._fits: dict[int, bool] = {}

    def fits(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` as they are when they meet.

        Undo the latest merge of either token again and again.  At each point
        the two pieces that touch must not have a merge that comes before the
        one just undone.  Of equal merges the leftmost is done first.
        """
        key = left << 32 | right
        known = self._fits.get(key)
        if known is None:
            known = self._fits[key] = self._compute_fit(left, right)
        return known

    def _compute_fit(self, a: int, b: int) -> bool:
        until, none = float("inf"), (-1, 0, 0)
        while True:
            rank = self.merges.get((a, b))
            if rank is not None and rank < until:
                return False
            of_a, of_b = self.parts.get(a, none), self.parts.get(b, none)
            if of_a[0] < 0 and of_b[0] < 0:
                return True
            if of_a[0] > of_b[0]:
                until, a = of_a[0], of_a[2]
            else:
                until, b = of_b[0] + 0.5, of_b[1]

    def _candidates(self, tail: bytes) -> list[tuple[int, int | None]]:
        """Lengths, longest first, of the tokens that can end in ``tail``; with the token if ``tail`` settles it."""
        found: list[tuple[int, int | None]] = [(n, None) for n in sorted(self.long_lengths.get(tail, ()), reverse=True)]
        found += [(len(tail) - i, self.ids[tail[i:]]) for i in range(len(tail)) if tail[i:] in self.ids]
        self.endings[tail] = found
        return found

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Encode sorted distinct words by a depth-first walk of their trie."""
        ids, endings, known, fits = self.ids, self.endings, self._fits, self.fits
        path: list[int] = []  # last token of each prefix of the current word
        size: list[int] = []  # and its length in bytes
        out, before = [], b""
        for word in words:
            if word in self.special:
                out.append([self.special[word]])
                continue
            n, shared = len(word), 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del path[shared:], size[shared:]
            for end in range(shared + 1, n + 1):
                tail = word[end - TAIL : end] if end > TAIL else word[:end]
                for length, token in endings.get(tail) or self._candidates(tail):
                    start = end - length
                    if token is None and (start < 0 or (token := ids.get(word[start:end])) is None):
                        continue
                    if start:
                        ok = known.get(path[start - 1] << 32 | token)
                        if not (fits(path[start - 1], token) if ok is None else ok):
                            continue
                    path.append(token)
                    size.append(length)
                    break
            tokens, end = [], n
            while end:
                tokens.append(path[end - 1])
                end -= size[end - 1]
            out.append(tokens[::-1])
            before = word
        return out


def character_classes(points: np.ndarray) -> np.ndarray:
    """Letter, number, space or other for each code point."""
    top = 0x110000 if len(points) and points.max() > 0xFFFF else 0x10000
    table = np.full(top, OTHER, np.uint8)
    # Surrogates are no characters and keep the class "other".
    chars = "".join(map(chr, [*range(0xD800), *range(0xE000, top)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for m in regex.finditer(pattern, chars):
            low, high = (i + 0x800 * (i >= 0xD800) for i in (m.start(), m.end() - 1))
            table[low : high + 1] = kind
    return table


class WordSplitter:
    """Vectorised form of the split pattern of byte-level vocabularies.

    The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+|
    ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """

    def __init__(self, special: list[bytes]) -> None:
        self.table = character_classes(np.zeros(0, np.uint32))
        self.special = special

    def starts(self, block: Block) -> np.ndarray:
        """Byte positions at which a word starts, documents' starts among them."""
        data = block.data
        if not len(data):
            return np.zeros(0, np.int64)
        cuts, inside = [block.starts[block.starts < block.ends]], []
        raw = data.tobytes()
        for token in self.special:
            at = raw.find(token)
            while at >= 0:
                row = np.searchsorted(block.ends, at, "right")
                if at + len(token) <= block.ends[row]:
                    cuts.append(np.array([at, at + len(token)]))
                    inside.append((at, at + len(token)))
                    at += len(token) - 1
                at = raw.find(token, at + 1)
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        points = data if len(lead) == len(data) else np.frombuffer(raw.decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
        if points.max() >= len(self.table):
            self.table = character_classes(points)
        kind, n = self.table[points], len(points)
        cut = np.zeros(n + 3, bool)
        cut[n:] = True
        cut[np.searchsorted(lead, np.concatenate(cuts))] = True
        start = cut.copy()
        start[1:n] |= kind[1:] != kind[:-1]
        runs = np.flatnonzero(start[:n])
        after = np.append(runs[1:], n)
        # Of white space before a word, the last character stands alone, or joins the word if it is a blank.
        gaps = (kind[runs] == SPACE) & ~cut[after]
        last, word = after[gaps] - 1, after[gaps]
        start[last] = True
        start[word] = points[last] != 32
        # An apostrophe that starts a word takes one of seven endings with it.
        quote = runs[(points[runs] == 39) & (after - runs == 1)]
        quote = quote[start[quote]]
        if len(quote):
            padded = np.append(points, np.zeros(3, points.dtype))
            one, two = padded[quote + 1], padded[quote + 2]
            short = np.isin(one, [ord(c) for c in "stmd"]) & ~cut[quote + 1]
            long = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))) & ~cut[quote + 1] & ~cut[quote + 2]
            start[quote[short | long] + 1] = False
            start[quote[short] + 2] = True
            start[quote[long] + 3] = True
        out = lead[np.flatnonzero(start[:n])]
        for low, high in inside:
            out = out[(out <= low) | (out >= high)]
        return out


class Encoder:
    """Encodes and decodes blocks of documents; keeps the words it has seen.

    ``encode_words`` turns sorted distinct words into token lists; the trie
    walk of the vocabulary does it unless another function is given.
    """

    def __init__(self, vocabulary: Vocabulary, encode_words: Callable[[list[bytes]], list] | None = None, word_table: int = WORD_TABLE) -> None:
        self.vocabulary = vocabulary
        self.encode_words = encode_words or vocabulary.encode_words
        self.splitter = WordSplitter(list(self.vocabulary.special))
        self.prints = Fingerprints()
        self.word_table = word_table
        self._forget()
        count = max(self.vocabulary.bytes) + 1
        pieces = [self.vocabulary.bytes.get(i, b"") for i in range(count)]
        self.piece_size = np.fromiter(map(len, pieces), np.int64, count)
        self.piece_start = np.cumsum(self.piece_size) - self.piece_size
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.tokens = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        order = sorted(range(len(words)), key=words.__getitem__)
        coded = self.encode_words([words[i] for i in order])
        size = np.fromiter(map(len, coded), np.int64, len(coded))
        flat = np.fromiter((t for tokens in coded for t in tokens), np.uint32, int(size.sum()))
        while self.used + len(flat) > len(self.tokens):
            self.tokens = np.concatenate([self.tokens, np.zeros_like(self.tokens)])
        self.tokens[self.used : self.used + len(flat)] = flat
        keys, at = keys[order], self.used + np.cumsum(size) - size
        self.used += len(flat)
        order = np.argsort(keys)
        place = np.searchsorted(self.keys, keys[order])
        self.keys, self.at, self.size = (np.insert(old, place, new[order]) for old, new in ((self.keys, keys), (self.at, at), (self.size, size)))

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents end to end, and each document's offset in them."""
        starts = self.splitter.starts(block)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(block.starts) + 1, np.int64)
        ends = np.append(starts[1:], len(block.data))
        found, first, word = np.unique(self.prints.ranges(self.prints.sums(block.data), starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, found)
        new = np.ones(len(found), bool)
        there = place < len(self.keys)
        new[there] = self.keys[place[there]] != found[there]
        if new.any():
            if len(self.keys) > self.word_table:
                self._forget()
                new[:] = True
            raw = block.data.tobytes()
            self._learn(found[new], [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            place = np.searchsorted(self.keys, found)
        size = self.size[place][word]
        ids = self.tokens[runs_to_index(self.at[place][word], size)]
        total = np.concatenate([[0], np.cumsum(size)])
        words = np.searchsorted(starts, np.append(block.starts, len(block.data)))
        return ids, total[words]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all documents end to end, and each document's offset in them."""
        size = self.piece_size[ids]
        total = np.concatenate([[0], np.cumsum(size)])
        return self.piece_bytes[runs_to_index(self.piece_start[ids], size)], total[offsets]


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text with a byte-level BPE vocabulary.

    ``vocabulary`` is the text of a ``tokenizers`` JSON file.  Returns per row
    of ``docs``: ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned
    32-bit integers) and ``decoded``, the text made from the ids.  A null text
    counts as empty and gives no ids; repeated rows stay repeated; other
    columns of ``docs`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(vocabulary))
        gc.disable()  # the word tables hold no cycles, and scanning them again and again takes a third of the time
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, offsets = encoder.encode(block)
                text, at = encoder.decode(ids, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block.starts)), pa.array(np.diff(offsets)), binary_column(ids, offsets * 4, pa.binary()), binary_column(text, at, pa.string())],
                    names=["doc_id", "n_tokens", "ids", "decoded"],
                )

    return docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(run, ENCODED_SCHEMA)
