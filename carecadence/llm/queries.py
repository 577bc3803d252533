"""The corpus operators applied to whole tables of a source folder.

Each function takes (spark, folder), reads the table it is meant for, and returns the
operator's result in a compact form: digests stand for texts and id lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecadence.llm import (
    byte_bpe,
    chat,
    collocations,
    hilbert,
    mixing,
    packing,
    repetition,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
)
from carecadence.llm.url_filter import Rule

#: Which addresses are wanted and which are not, whatever the language models say.
URL_RULES = [
    Rule("com/", allow=True),
    Rule("example.com/en/", allow=False),
    Rule("www.example.com/en/", allow=True),
    Rule("net/es/", allow=False),
    Rule("net/fr/", allow=False),
]

#: The id that closes every packed document.
END_ID = 2
#: Collocations listed per language.
LISTED_PHRASES = 2000

SHARDS = 16
#: Columns that readers of the shards filter on.
SHARD_AXES = ["lang", "source", "n_chars", "doc_id"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document after passages of earlier documents are cut out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cut = substring_dedup.remove_repeated_passages(spark, docs)
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return cut.select("doc_id", "n_words", "n_removed", _sha256(words).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(spark, _table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the language models."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(spark, pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document and its place there, along a curve through the metadata."""
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = hilbert.shard_along_curve(docs, SHARD_AXES, SHARDS, ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of each document, and what they decode to, as digests.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment's TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = _table(spark, folder, "documents").select("doc_id", byte_bpe.encode_and_decode(spark, "text", ranks).alias("text"))
    return encoded.select(
        "doc_id",
        byte_bpe.token_count("text.ids").alias("n_tokens"),
        F.sha2("text.ids", 256).alias("ids_sha256"),
        F.sha2("text.decoded", 256).alias("decoded_sha256"),
    )


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of each document and whether it is worth keeping."""
    measured = repetition.measure_repetition(_table(spark, folder, "documents").select("doc_id", "text"))
    m = F.col("repetition")
    return measured.select(
        "doc_id",
        *(m[name].alias(name) for name in repetition.COUNTS[:5]),
        repetition.too_short_or_repetitive(m).alias("base_failed"),
        F.col("acceptable").alias("kept"),
        *(m[name].alias(name) for name in [*repetition.COUNTS[5:], *repetition.PHRASES]),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) and tells what can be read back."""
    read = chat.read_back(chat.format_conversations(turns))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(spoken).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        _sha256(F.col("loss_text")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands when all sources are mixed to their weights."""
    docs = _table(spark, folder, "documents").select("doc_id", "source")
    return mixing.mix_sources(spark, docs).select("doc_id", "source", "block", "slot", "position")


def for_training(doc_id: Column) -> Column:
    """Two thirds of all ids; the others stay unseen, to measure accuracy on."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) != 1


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model of the folder's labels, without those kept for measuring."""
    labels = _table(spark, folder, "labels").filter(for_training(F.col("doc_id"))).select("doc_id", "toxic")
    return toxicity.train(spark, _table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    scored = toxicity_model(spark, folder).score(_table(spark, folder, "documents").select("doc_id", "text"))
    return scored.select(
        "doc_id",
        (~for_training(F.col("doc_id"))).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The training sequence of each piece of a document, and its place there.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment's TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack(spark, docs, ranks, END_ID).select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    found = collocations.collocations(spark, _table(spark, folder, "documents").select("doc_id", "lang", "text"))
    ranked = collocations.best_of_each_language(found, LISTED_PHRASES)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
