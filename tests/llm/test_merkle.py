"""Merkle manifests against a plain tree. All texts are made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from carecadence.llm import merkle


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[int, str]]]]:
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            first = i // 8 * 8
            way.append((i - first, "".join(n for j, n in enumerate(nodes[first : first + 8], first) if j != i)))
        nodes, at = [h("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], ways


# With small blocks, a few hundred rows take several rounds of exchange.
@pytest.mark.parametrize("block_levels", [0, 1, 4])
def test_manifest(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    sizes = {None: 9, "": 1, "a": 600, "b": 65, "B": 8, "é": 3}
    rows = [(lang, i * 7 % 1000, None if i == 5 else f"téxt {i}") for lang, n in sizes.items() for i in range(n)]
    rows += [("a", 3, "again"), ("a", 3, "again"), ("a", None, ""), ("b", None, None)]
    # "root" clashes with an added column, "block" and "leaves" with names that are used on the way.
    docs = spark.createDataFrame(rows, "lang string, doc_id long, text string").withColumns({c: F.lit("mine") for c in ("root", "block", "leaves")})
    docs = docs.withColumn("leaf", merkle.row_digest("lang", "doc_id", "text"))
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"

    trees = defaultdict(list)
    for row in rows:
        trees[row[0]].append((row[1] is not None, row[1] or 0, h("".join(map(value, row)))))
    languages = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    tops = {lang: plain_tree([leaf for *_, leaf in sorted(trees[lang])]) for lang in languages}
    root, upper = plain_tree([tops[lang][0] for lang in languages])
    expected = sorted(
        (leaf, tops[lang][0], root, tuple(way + up))
        for lang, up in zip(languages, upper)
        for (*_, leaf), way in zip(sorted(trees[lang]), tops[lang][1])
    )
    found = merkle.build_manifest(spark, docs).withColumns(
        {"folded": merkle.fold("leaf", "proof"), "other": merkle.fold(merkle.row_digest(F.lit("other")), "proof")}
    )
    found = found.collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found) == expected
    assert all(r.block == r.leaves == "mine" and r.folded == root != r.other for r in found)


def test_few_rows(spark):
    docs = spark.createDataFrame([("a", 1, h("x"))], "lang string, doc_id long, leaf string")
    assert merkle.build_manifest(spark, docs.limit(0)).collect() == []
    (only,) = merkle.build_manifest(spark, docs).collect()
    assert (only.subroot, only.root, only.proof) == (h("x"), h("x"), [])
