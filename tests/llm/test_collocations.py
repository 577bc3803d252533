"""Collocations against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecadence.llm import collocations


def test_summary_keeps_every_frequent_key():
    pick = np.random.default_rng(5)
    keys = np.concatenate([pick.integers(0, 5_000, 20_000), np.repeat(np.arange(40), 12)]).astype(np.uint64)
    pick.shuffle(keys)
    summary = collocations.Summary.empty(len(keys) // 10 + 1)
    for part in np.array_split(keys, 17):
        summary.add(part, np.ones(len(part), np.int64))
        assert len(summary.keys) <= summary.capacity
    counts = Counter(keys.tolist())
    assert summary.lost < 10
    assert {k for k, n in counts.items() if n >= 10} <= set(summary.at_least(10).tolist())


def plain(rows, least: int, longest: int) -> set[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for run in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", run)
            total[lang] += len(found)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    out = set()
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if a >= least and len(p) > 1}
        for p, a in frequent.items():
            inside = any(
                100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                for q, b in frequent.items()
                if len(q) > len(p)
            )
            if not inside:
                score, cut = min((a * a * 1_000_000 // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                out.add((lang, " ".join(p), a, of[p[:cut]], of[p[cut:]], total[lang], score))
    return out


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations(spark, longest):
    pick = random.Random(longest)
    joints = [" ", "  ", "\t", ", ", ".", "\n", "! "]
    texts = [
        "".join(pick.choice("abcDé") + pick.choices(joints, [9, 1, 1, 1, 1, 1, 1])[0] for _ in range(pick.randint(0, 60)))
        for _ in range(80)
    ]
    rows = [(pick.choice(["en", "fr", None]), t) for t in texts]
    rows += [("en", None), (None, ""), ("xx", " \t"), ("en", "New York. " * 50), ("en", "new york"), ("en", "new york")]
    rows += [("long", "so it goes on " * 100_000)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({"chunk": F.lit("mine"), "phrase": F.lit(1)})
    got = collocations.collocations(spark, docs, least=5, longest=longest, chunk_bytes=1_000)
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 5, longest)
    best = collocations.best_of_each_language(spark.createDataFrame(got, "lang string, phrase string, a long, l long, r long, n long, score long"), 3)
    for lang, of in {lang: sorted((r for r in got if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode())) for lang in ("en", "fr")}.items():
        assert [r.phrase for r in best.filter(F.col("lang") == lang).orderBy("rank").collect()] == [r[1] for r in of[:3]]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(spark, docs).collect() == []
