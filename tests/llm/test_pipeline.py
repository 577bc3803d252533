"""The corpus pipeline as a whole, and the order it keeps. All texts here are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from carecadence.llm import mixing
from carecadence.session import materialize


pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeo", k=pick.randint(2, 7))) for _ in range(n))


def test_all_stages(spark, tmp_path):
    passage = sentence(5000, 60)
    texts = {i: sentence(i, 80) for i in range(300)}
    toxic = {i for i in texts if i % 4 == 3}
    for i in toxic:
        texts[i] = f"you clown {texts[i]} you moron"
    texts |= {1000: texts[0], 1001: texts[0], 1002: f"{sentence(1002, 90)} {passage}", 1003: f"{passage} {sentence(1003, 90)}"}
    texts |= {1004: None, 1005: ""}
    # The last columns have names that the stages use themselves.
    own = ["toxicity", "n_words", "n_removed", "block", "slot", "component"]
    rows = [(i, t, None if i == 8 else f"s{i % 3}", len(t or ""), *own) for i, t in texts.items()]
    columns = "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{c} string" for c in own)
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(300)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == set(texts) - toxic - {1000, 1001, 1005}
    assert sorted(r.position for r in found.values()) == list(range(len(found)))
    assert all([r[c] for c in own] == own for r in found.values())
    assert found[0].text == texts[0] and found[1002].text == texts[1002]
    assert found[1003].text == sentence(1003, 90) and found[1003].n_chars == len(found[1003].text)
    ranks = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in found.values():
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert ids == ranks.encode(r.text or "", add_special_tokens=False).ids and r.n_tokens == len(ids)


def test_mixed_order_survives_files(spark):
    source = F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 7))
    text = F.expr("repeat(concat('word ', id, ' '), int(id % 50))")
    docs = spark.range(900).select(F.col("id").alias("doc_id"), source.alias("source"), text.alias("text"))
    expected = {r.doc_id: r.position for r in mixing.mix_sources(spark, docs).collect()}
    mixed = corpus_pipeline.mix(spark, docs, "").repartition(12, "doc_id")
    rows = corpus_pipeline.tokenize(spark, materialize(spark, mixed, "mixed"), "").collect()
    assert [r.position for r in rows] == list(range(900))
    assert {r.doc_id: r.position for r in rows} == expected
