"""BPE coding against the tokenizers library, and packing by its own laws."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from ehrflow.llm.bpe import encode_documents
from ehrflow.llm.packing import best_completion, best_plan, pack_pieces, token_pieces
from ehrflow.llm.queries import vocabulary_text
from ehrflow.sources.tables import written
from tests.llm import brute

# Texts invented for the test, many of them on the edges of the split rule.
TEXTS = [
    None, "", " ", "it's we'll they've 's ''s !'s x's's 'lla 're", "  two  blanks \n\n x \t y  ", "a <|endoftext|> b<|endoftext|>",
    "日本語 テスト 🎉 १२ 𝒜𝒷 ½", "aaaaaaaaaaaaaaaa a", "x\r\n\r\ny  ", " " * 50 + "x", "=" * 33 + " " + "*" * 77, "\x00\x01 \x1c a\u0085b",
    brute.prose(random.Random(1), 9000),
]


def documents(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, ids string")


def expected():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_encoding_and_round_trip(spark):
    want = expected()
    for row in encode_documents(documents(spark), vocabulary_text()).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == want[row.doc_id]
        assert row.n_tokens == len(want[row.doc_id])
        assert row.decoded == (TEXTS[row.doc_id] or "")


def test_pieces_and_sequences(spark):
    want, capacity = expected(), 64
    placed = pack_pieces(written(token_pieces(documents(spark), vocabulary_text(), capacity), "test-pieces"), capacity).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(placed, key=lambda r: r.piece):
        assert row.start == len(texts[row.doc_id])
        texts[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.piece == 0 or row.length == capacity
    assert [texts[i] for i in range(len(TEXTS))] == [ids + [0] for ids in want]
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= capacity


def test_completion_beats_best_fit():
    # Best fit closes 6 + 4 and is left with waste; completing bins around the largest needs the least.
    plan = best_plan({6: 1, 5: 2, 3: 2, 2: 2}, 13)
    assert sum(times for _, times in plan) == 2
    for filling, _ in plan:
        assert sum(filling) <= 13


def test_completion_wastes_least():
    draw = random.Random(1)
    for _ in range(200):
        lengths = sorted(draw.sample(range(3, 60), draw.randint(1, 7)), reverse=True)
        counts, room = {n: draw.randint(1, 3) for n in lengths}, draw.randint(1, 120)
        sums = {0}
        for n in lengths:
            for _ in range(counts[n]):
                sums |= {s + n for s in sums if s + n <= room}
        filling = best_completion(counts, lengths, room)
        assert sum(filling) == max(sums) and all(filling.count(n) <= counts[n] for n in filling)


def test_empty_tables_and_repeated_rows(spark):
    none = documents(spark).where("false")
    assert encode_documents(none, vocabulary_text()).count() == 0
    assert pack_pieces(written(token_pieces(none, vocabulary_text()), "test-pieces")).count() == 0
    odd = spark.createDataFrame([(None, "same text"), (3, "same text"), (3, "same text"), (3, None)], "doc_id bigint, text string")
    assert sorted(r.n_tokens for r in encode_documents(odd, vocabulary_text()).collect()) == [0, 2, 2, 2]
    placed = pack_pieces(written(token_pieces(odd, vocabulary_text()), "test-pieces")).collect()
    assert sorted(r.length for r in placed) == [1, 3, 3, 3] and len({r.sequence_id for r in placed}) == 1


def fewest_sequences(sizes, capacity):
    """The smallest number of sequences for a few pieces, by trying all ways."""
    best = len(sizes)

    def place(at, filled):
        nonlocal best
        if at == len(sizes):
            best = min(best, len(filled))
        elif len(filled) < best:
            for i in range(len(filled)):
                if filled[i] + sizes[at] <= capacity and filled[i] not in filled[:i]:
                    place(at + 1, [*filled[:i], filled[i] + sizes[at], *filled[i + 1 :]])
            place(at + 1, [*filled, sizes[at]])

    place(0, [])
    return best


def test_plans_need_the_fewest_sequences():
    draw = random.Random(1)
    assert sum(times for _, times in best_plan({n: 1000 for n in (900, 350, 798, 250, 950, 100, 748)}, 2048)) == 2000
    for _ in range(200):
        capacity = draw.randint(8, 60)
        sizes = sorted((draw.randint(1, capacity) for _ in range(draw.randint(1, 10))), reverse=True)
        plan = best_plan(Counter(sizes), capacity)
        assert all(sum(filling) <= capacity for filling, _ in plan)
        assert sorted((n for filling, times in plan for n in filling * times), reverse=True) == sizes
        assert sum(times for _, times in plan) == fewest_sequences(sizes, capacity)
