"""Prepares a document corpus for training a language model, in five stages.

Toxic documents go, one document of each near-duplicate group stays, passages that earlier
documents hold are cut, sources are mixed to their weights, and texts become token ids.
Every stage is a function of (spark, docs, folder); its result is written before the next
stage reads it.

Stages return the columns they were given, with their values, whatever these are called; only
text and n_chars follow the cuts, and an input column position gives way to that of the mix.  A
document with a null or empty text stays unless a smaller doc_id has an empty text too.  A null
source is a source of its own.  An empty table gives an empty one with all columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecadence.llm import byte_bpe, mixing, queries, simhash, substring_dedup, toxicity
from carecadence.llm.ranges import free_name
from carecadence.session import materialize


def _set_aside(docs: DataFrame, names: list[str]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with columns of these names renamed, and the columns that bring all back."""
    aside = {c: free_name(docs, f"own_{c}") for c in docs.columns if c.lower() in names}
    return docs.withColumnsRenamed(aside), [F.col(aside.get(c, c)).alias(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score, learned from the folder's labels, is low enough."""
    score = free_name(docs, "toxicity")
    scored = queries.toxicity_model(spark, folder).score(docs, name=score)
    return scored.filter(F.col(score) < toxicity.TOXIC_SCORE).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(spark, docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; n_chars follows the text."""
    docs, columns = _set_aside(docs, substring_dedup.RESULTS)
    cut = substring_dedup.remove_repeated_passages(spark, docs)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their position in an order that mixes the sources to their weights."""
    docs, columns = _set_aside(docs.drop(*(c for c in docs.columns if c.lower() == "position")), ["block", "slot"])
    return mixing.mix_sources(spark, docs).select(*columns, "position")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in order of position, with their packed token ids and number of tokens.

    Files are not read back in the order they were written in, so the rows are sorted here, and
    position stays for readers of the result.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = mixing.in_mixed_order(docs).withColumn("token_ids", byte_bpe.encode(spark, "text", ranks))
    return encoded.withColumn("n_tokens", byte_bpe.token_count("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix),
    ("token_ids", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the folder's documents; each result is written and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, folder), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, folder)
