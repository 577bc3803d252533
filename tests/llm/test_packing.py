"""Packing against plain best-fit decreasing and another encoder. All texts are made up for the tests."""

from __future__ import annotations

import bisect
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from carecadence.llm import packing


def plain_best_fit(lengths: list[int], capacity: int) -> list[int]:
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else capacity
        bisect.insort(rooms, room - length)
    return rooms


@pytest.mark.parametrize("capacity", [1, 7, 100, 1024])
def test_plan_equals_plain_best_fit(capacity):
    pick = random.Random(capacity)
    for _ in range(20):
        lengths = pick.choices(range(1, capacity + 1), k=pick.randint(0, 400))
        plan = packing.best_fit_decreasing(Counter(lengths), capacity)
        used = defaultdict(list)
        for length, n in Counter(lengths).items():
            runs = [r for r in zip(*vars(plan).values()) if r[0] == length]
            for number in range(n):
                _, first, sequence, each, offset = max(r for r in runs if r[1] <= number)
                inside = number - first
                used[sequence + inside // each].append((offset + inside % each * length, length))
        rooms = []
        for places in used.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            rooms.append(capacity - end)
        assert sorted(rooms) == plain_best_fit(lengths, capacity)


def test_pieces_hold_all_tokens(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    word = "word é ,\t"
    texts = ["one", None, "", " \n ", word * 900, "Zebra's 12 　x", "one", "<|endoftext|>", "a b " * 300_000]
    rows = [(i if i != 1 else None, text, "mine", i) for i, text in enumerate(texts)] + [(0, "one", "mine", 0)]
    # "length" clashes with an added column, "task" with a name that is used on the way.
    docs = spark.createDataFrame(rows, "doc_id long, text string, task string, length long")
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    packed = packing.pack(spark, docs, ranks, 2, capacity=64).collect()
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    other.encode_special_tokens = True

    expected, got = Counter(), Counter()
    for doc_id, text, _, _ in rows:
        ids = [*other.encode(text or "", add_special_tokens=False).ids, 2]
        head = len(ids) % 64 or 64
        cuts = [0, *range(head, len(ids) + 1, 64)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[doc_id, piece, a, b - a, tuple(ids[a:b])] += 1
    sequences = defaultdict(list)
    for r in packed:
        assert r.task == "mine"
        got[r.doc_id, r.piece, r.start, r.length, tuple(np.frombuffer(r.token_ids, "<u4").tolist())] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
    assert got == expected
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) == len(plain_best_fit([r.length for r in packed], 64))
    assert packing.pack(spark, docs.limit(0), ranks, 2).collect() == []
