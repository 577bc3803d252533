"""Substring dedup, SimHash, repetition rules and BPE against plain brute-force versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from carecadence.llm import byte_bpe, repetition, simhash, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeé", k=pick.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    passage, long = sentence(1, 20), sentence(2, 30_000)
    texts = [
        (0, f"{sentence(3, 30)}\n{passage}"), (1, f"{passage} {sentence(4, 40)}"), (2, passage), (2, passage),
        (3, f"  {sentence(5, 10)}\t{passage}\r\n{sentence(6, 9)}  "), (4, None), (5, ""), (6, " \n\t "),
        (7, " ".join("abcdefghijklm")), (8, " ".join("abcdefghijklmn")), (9, "x y " * 30), (10, "x y " * 40),
        (None, passage), (None, f"{passage} end"), (11, long), (12, f"{long} more"), (13, "one two"), (14, "ONE two"),
    ]  # ids repeat, are missing, and texts are null, empty, blank, equal or very long
    return texts + [(100 + i, sentence(100 + i, 5 + i)) for i in range(60)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # "chunk" and "n_words" clash with names that the operators use themselves.
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumns({"chunk": F.lit("mine"), "n_words": F.lit(-1), "lang": F.lit(None).cast("string")})


@pytest.mark.parametrize("chunk_bytes", [8 << 20, 2_000])
def test_repeated_passages(spark, docs, rows, chunk_bytes):
    rank = lambda i: float("inf") if i is None else i
    first = defaultdict(lambda: float("inf"))
    for doc_id, text in rows:
        found = WORD.findall(text or "")
        for i in range(len(found) - 12):
            key = tuple(found[i : i + 13])
            first[key] = min(first[key], rank(doc_id))
    expected = Counter()
    for doc_id, text in rows:
        found = WORD.findall(text or "")
        gone = {i + k for i in range(len(found) - 12) if first[tuple(found[i : i + 13])] < rank(doc_id) for k in range(13)}
        kept = tuple(w for i, w in enumerate(found) if i not in gone)
        expected[doc_id, len(found), len(gone), text is None, kept if gone else text] += 1
    got = Counter()
    for r in substring_dedup.remove_repeated_passages(spark, docs, chunk_bytes=chunk_bytes).collect():
        assert r.chunk == "mine"
        assert r.n_removed == sum(s.end_word - s.first_word for s in r.removed_spans)
        text = tuple(WORD.findall(r.text)) if r.n_removed else r.text
        got[r.doc_id, r.n_words, r.n_removed, r.text is None, text] += 1
    assert got == expected


def simple_simhash(text: str | None) -> int:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, docs, rows):
    prints = [simple_simhash(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 4:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    expected = Counter((r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    assert Counter(map(tuple, simhash.near_duplicates(spark, docs).collect())) == expected
    kept = Counter(r.doc_id for r in simhash.one_per_group(spark, docs).collect())
    assert kept == Counter([i for i in least.values() if i is not None] + [r[0] for r in rows if r[0] is None])


def test_place_triples_meet_every_four_places():
    triples = simhash.place_triples()
    assert all(any(set(t) <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_long_posting_lists_are_linked_like_short_ones():
    pick = np.random.default_rng(1)
    members = np.unique(np.array([sum(1 << int(b) for b in pick.choice(40, pick.integers(0, 9), replace=False)) for _ in range(500)], np.uint64))

    def groups(links):
        group = {int(m): int(m) for m in members}
        for a, b in np.concatenate(links, axis=1).T.tolist():
            old, new = group[a], group[b]
            group = {m: new if g == old else g for m, g in group.items()}
        return {frozenset(m for m in group if group[m] == g) for g in group.values()}

    assert groups(simhash._link_short(members)) == groups(simhash._link_long(members, np.arange(40)))


def test_repetition(docs, rows):
    expected = Counter()
    for doc_id, text in [*rows]:
        text = text or ""
        found = WORD.findall(text)
        runs = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        times = Counter(runs)
        again = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        counts = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        expected[doc_id, counts] += 1
    measured = repetition.measure_repetition(docs).collect()
    assert Counter((r.doc_id, tuple(r.repetition)[:5]) for r in measured) == expected
    verdict = {r.doc_id: r.acceptable for r in measured}
    assert verdict[11] and not verdict[9] and not verdict[4]


@pytest.mark.parametrize("n", [0, 1, 500])
def test_windows_said_before(n):
    pick = np.random.default_rng(n)
    hashes, ranks = pick.integers(0, 300, n).astype(np.uint64) << np.uint64(55), pick.integers(1, 5, n).astype(np.int32)
    earlier = np.unique(hashes)[::7]
    before = lambda known: [h in known or any(ranks[hashes == h] < r) for h, r in zip(hashes, ranks)]
    assert substring_dedup._after_first(hashes, ranks).tolist() == before(set())
    # Those that earlier chunks hold come in any order, range by range.
    assert substring_dedup._after_first(hashes, ranks, earlier[::-1]).tolist() == before(set(earlier))


def test_repeated_characters(docs, rows):
    expected = Counter()
    for doc_id, text in rows:
        found = WORD.findall(text or "")
        chars = []
        for n in repetition.MAX_PHRASE_SHARE:
            earlier, again = set(), set()
            for i in range(len(found) - n + 1):
                run = tuple(found[i : i + n])
                again |= {i + k for k in range(n)} if run in earlier else set()
                earlier.add(run)
            chars.append(sum(len(found[i]) for i in again))
        lines, line_chars = set(), 0
        for line in (text or "").split("\n"):
            line_chars += sum(map(len, WORD.findall(line))) if line in lines else 0
            lines.add(line)
        expected[doc_id, (line_chars, *chars)] += 1
    measured = repetition.measure_repetition(docs).collect()
    assert Counter((r.doc_id, tuple(r.repetition)[5:]) for r in measured) == expected


def test_long_repeats_have_stricter_limits(spark):
    """Two texts with as many repeated words: 22 in one passage, or in phrases of five or six."""
    words = [f"w{i:03}" for i in range(100)]
    passage = words[:78] + words[:22]
    phrases = words[:78] + words[:5] + words[10:15] + words[20:26] + words[30:36]
    texts = spark.createDataFrame([(1, " ".join(passage)), (2, " ".join(phrases))], "doc_id long, text string")
    measured = {r.doc_id: r for r in repetition.measure_repetition(texts).collect()}
    assert measured[1].repetition.dup_chars_5 == measured[2].repetition.dup_chars_5 == 88
    assert not measured[1].acceptable and measured[2].acceptable


def test_byte_bpe(spark, docs, rows):
    tiktoken = pytest.importorskip("tiktoken")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    odd = [(-1, "aaaaaaa" * 300), (-2, "it's\n\n  we'll 12345 <|endoftext|> \U0001f600 日本"), (-3, "\u0000 x")]
    frame = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    coded = frame.withColumn("ids", byte_bpe.encode(spark, "text", ranks))
    coded = coded.withColumns({"back": byte_bpe.decode(spark, "ids", ranks), "n": byte_bpe.token_count("ids")}).collect()
    with open(ranks, "rb") as lines:
        tokens = byte_bpe.Merges(lines.read().splitlines()).tokens
    plain = tiktoken.Encoding(
        "plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )
    for r in coded:
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(r.text or "")
        assert r.back.decode() == (r.text or "") and r.n * 4 == len(r.ids)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert substring_dedup.remove_repeated_passages(spark, none).count() == 0
    assert simhash.near_duplicates(spark, none).count() == 0
    assert repetition.measure_repetition(none).count() == 0
