"""Collocations: phrases whose words stand together far more often than apart.

Nearly all phrases of a corpus are rare, so counting each by its text would mostly shuffle
phrases that no report shows.  Two passes avoid that:

1. Texts are dealt into chunks.  A chunk hashes its phrases and sends each hash once, with its
   count, to the task of its range of hashes.  There the counts of all chunks are merged into a
   Misra-Gries summary.  It has more counters than the range's phrases divided by the
   threshold, so it loses less than the threshold of any count: no frequent phrase is missed.
2. Every chunk gets back those of its hashes that may be frequent, and counts these phrases
   exactly, by their text.

So different phrases that share a hash cost a little time, and never change a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecadence.llm import words as W
from carecadence.llm.ranges import text_bytes
from carecadence.operators.relational import bounded_broadcast
from carecadence.session import materialize

#: Text of one chunk, and of one range of hashes.
CHUNK_BYTES = 8 << 20
#: Language of texts that name none.
NO_LANGUAGE = "und"

#: What each byte is: part of a word, a blank between words, or the end of a run of words.
_WORD, _BLANK, _BREAK = 0, 1, 2
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[[0x20, 0x09]] = _BLANK
_KINDS[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = _BREAK

#: Bytes of a hash that are sent.  Equal short hashes only let rare phrases through to pass two.
_HASH_BYTES = 6
#: Rows that share a lookup key are spread over this many tasks.
_SALTS = 8


@dataclass
class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters, each too low by at most ``lost``."""

    capacity: int
    keys: np.ndarray
    counts: np.ndarray
    lost: int = 0

    @classmethod
    def empty(cls, capacity: int) -> "Summary":
        return cls(capacity, np.zeros(0, np.uint64), np.zeros(0, np.int64))

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge in more counts; ``lost`` stays below the merged mass divided by the capacity."""
        keys, counts = _totals(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        if len(keys) > self.capacity:
            at = len(keys) - self.capacity - 1
            cut = int(np.partition(counts, at)[at])
            keys, counts = keys[counts > cut], counts[counts > cut] - cut
            self.lost += cut
        self.keys, self.counts = keys, counts

    def at_least(self, threshold: int) -> np.ndarray:
        """All keys that may occur so often, in ascending order."""
        return self.keys[self.counts + self.lost >= threshold]


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in ascending order, and the sum of the counts of each."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys, highest bytes first, so that equal high bytes stand together."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, _HASH_BYTES - 1 :: -1].T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(_HASH_BYTES, -1)
    keys = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    keys[:, :_HASH_BYTES] = planes[::-1].T
    return keys.view("<u8").ravel()


@dataclass
class Phrases:
    """All phrases of up to some length in a stretch of text: where they are, and their hashes."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    size: np.ndarray
    language: np.ndarray
    hashes: np.ndarray

    def spelled(self, chosen: np.ndarray) -> pa.Array:
        """The chosen phrases as text, one space between words."""
        starts, lengths = self.starts[chosen], (self.ends - self.starts)[chosen]
        offsets = np.append(0, np.cumsum(lengths))
        return W.strings(self.text[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])], offsets)


def _stretches(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts text after breaks, into stretches of about ``BLOCK_BYTES``; no phrase spans a break."""
    first = 0
    while first < len(data):
        end = min(first + W.BLOCK_BYTES, len(data))
        while end < len(data) and _KINDS[data[end - 1]] != _BREAK:
            near = np.flatnonzero(_KINDS[data[end : end + 4096]] == _BREAK)
            end = end + int(near[0]) + 1 if len(near) else min(end + 4096, len(data))
        yield first, end
        first = end


def _phrases(rows: pa.Table, longest: int) -> Iterator[Phrases]:
    """The phrases of a table of texts that each end with a break, in stretches."""
    data, offsets = W.utf8(rows["text"])
    languages = rows["language"].combine_chunks().dictionary_encode()
    numbers = languages.indices.to_numpy()
    seeds = W.line_hashes(*_joined([x.encode() for x in languages.dictionary.to_pylist()]))
    for a, b in _stretches(data):
        block = data[a:b]
        block = block + ((block >= 0x41) & (block <= 0x5A)) * np.uint8(0x20)
        kind = _KINDS[block]
        inside = kind == _WORD
        fresh = np.append(True, ~inside[:-1])
        starts, ends = np.flatnonzero(inside & fresh), np.flatnonzero(~inside & ~fresh)
        if len(ends) < len(starts):  # only where a text doesn't end with a break
            ends = np.append(ends, len(block))
        if not len(starts):
            continue
        run = np.cumsum(kind == _BREAK)[starts]
        language = numbers[np.searchsorted(offsets, starts + a, side="right") - 1]
        values = W.line_hashes(block, starts, ends)
        # One blank stays behind every word.
        keep = inside | ~fresh
        at = np.cumsum(keep) - 1
        text = np.where(inside, block, np.uint8(0x20))[keep]
        found: list[tuple[np.ndarray, ...]] = []
        for size in range(1, longest + 1):
            first = np.arange(len(starts) - size + 1)
            first = first[run[first] == run[first + size - 1]]
            hashes = W.scramble(W.rolling(values, first, first + size) ^ seeds[language[first]])
            where = at[starts[first]], at[ends[first + size - 1] - 1] + 1
            found.append((*where, np.full(len(first), size, np.int32), language[first], hashes >> np.uint64(64 - 8 * _HASH_BYTES)))
        yield Phrases(text, *(np.concatenate(parts) for parts in zip(*found)))


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([len(t) for t in texts])
    return np.frombuffer(b"".join(texts), np.uint8), ends - [len(t) for t in texts], ends


def frequent_phrases(
    spark: SparkSession,
    docs: DataFrame,
    least: int,
    longest: int,
    text: str = "text",
    language: str = "lang",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Rows (lang, phrase, size, count) of all phrases of 1 to ``longest`` words that occur at
    least ``least`` times in a language, with their exact counts.

    A row of size 0 with an empty phrase counts all words of its language.
    """
    parts = 1 + text_bytes(docs, text) // chunk_bytes
    # The added line end closes the last phrase of every text.
    chunked = docs.select(
        F.pmod(F.xxhash64(*docs.columns), F.lit(parts)).cast("int").alias("chunk"),
        F.coalesce(language, F.lit(NO_LANGUAGE)).alias("language"),
        F.concat(F.coalesce(text, F.lit("")), F.lit("\n")).alias("text"),
    )
    width = (1 << 8 * _HASH_BYTES) // parts + 1

    def send(rows: pa.Table) -> pa.Table:
        every = [np.unique(found.hashes, return_counts=True) for found in _phrases(rows, longest)]
        keys, counts = _totals(*(np.concatenate(x) for x in zip(*every))) if every else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        cuts = np.searchsorted(keys, np.arange(1, parts, dtype=np.uint64) * np.uint64(width))
        groups = [(i, k, c) for i, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts))) if len(k)]
        return pa.table(
            {
                "range": pa.array([i for i, _, _ in groups], pa.int32()),
                "chunk": pa.array([rows["chunk"][0].as_py()] * len(groups), pa.int32()),
                "mass": pa.array([int(c.sum()) for _, _, c in groups], pa.int64()),
                "hashes": pa.array([_pack(k) for _, k, _ in groups], pa.binary()),
                "counts": pa.array([c.astype("<u4").tobytes() for _, _, c in groups], pa.binary()),
            }
        )

    def answer(rows: pa.Table) -> pa.Table:
        """For each chunk, those of its hashes that may be frequent."""
        hashes, counts = rows["hashes"].to_pylist(), rows["counts"].to_pylist()
        summary = Summary.empty(sum(rows["mass"].to_pylist()) // least + 1)
        waiting, held = [], 0
        for i, packed in enumerate(hashes):
            waiting.append((_unpack(packed), np.frombuffer(counts[i], "<u4").astype(np.int64)))
            held += len(waiting[-1][0])
            if held > summary.capacity or i == len(hashes) - 1:
                summary.add(*(np.concatenate(x) for x in zip(*waiting)))
                waiting, held = [], 0
        frequent = summary.at_least(least)
        found = [np.intersect1d(_unpack(packed), frequent, assume_unique=True) for packed in hashes]
        filled = [i for i, keys in enumerate(found) if len(keys)]
        return pa.table({"chunk": rows["chunk"].take(pa.array(filled, pa.int64())), "hashes": pa.array([_pack(found[i]) for i in filled], pa.binary())})

    def count(rows: pa.Table, answers: pa.Table) -> pa.Table:
        """The exact counts of this chunk's phrases that may be frequent, and of its words."""
        chosen = np.sort(np.concatenate([np.zeros(0, np.uint64), *map(_unpack, answers["hashes"].to_pylist())]))
        languages = rows["language"].combine_chunks().dictionary_encode().dictionary
        counted, total = [], np.zeros(len(languages), np.int64)
        # A small table rules most other hashes out before the search.
        low = np.uint64((1 << 22) - 1)
        known = np.zeros(1 << 22, dtype=bool)
        known[chosen & low] = True
        for found in _phrases(rows, longest):
            total += np.bincount(found.language[found.size == 1], minlength=len(languages))
            if not len(chosen):
                continue
            hits = np.flatnonzero(known[found.hashes & low])
            at = np.minimum(np.searchsorted(chosen, found.hashes[hits]), len(chosen) - 1)
            hits = hits[chosen[at] == found.hashes[hits]]
            spelled = pa.table({"language": found.language[hits], "phrase": found.spelled(hits), "size": found.size[hits]})
            counted.append(spelled.group_by(["language", "phrase", "size"]).aggregate([([], "count_all")]))
        words = {"language": np.arange(len(total)), "phrase": [""] * len(total), "size": np.zeros(len(total), int), "count_all": total}
        every = pa.concat_tables([pa.table(words), *counted], promote_options="permissive")
        every = every.group_by(["language", "phrase", "size"]).aggregate([("count_all", "sum")])
        return pa.table(
            {
                "lang": languages.take(every["language"].combine_chunks()),
                "phrase": every["phrase"],
                "size": every["size"].cast(pa.int32()),
                "count": every["count_all_sum"].cast(pa.int64()),
            }
        )

    answers = (
        chunked.groupBy("chunk")
        .applyInArrow(send, "range int, chunk int, mass long, hashes binary, counts binary")
        .groupBy("range")
        .applyInArrow(answer, "chunk int, hashes binary")
    )
    counted = chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(count, "lang string, phrase string, size int, count long")
    return (
        counted.groupBy("lang", "phrase", "size")
        .agg(F.sum("count").alias("count"))
        .filter((F.col("count") >= least) | (F.col("size") == 0))
    )


def _with_count(rows: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    """``rows`` with the count of the phrase in column ``part``.

    Very many phrases may contain one common word, so its count is looked up in several tasks.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(_SALTS)))
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SALTS - 1).cast("long")))
    copies = counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name), salts.alias("salt"))
    return salted.join(copies, ["lang", part, "salt"]).drop("salt")


def _inner(phrase: Column, size: int) -> Column:
    """The shorter phrases of two words or more inside a phrase of ``size`` words."""
    split = F.split(phrase, " ")
    return F.array(*(F.array_join(F.slice(split, i + 1, n), " ") for n in range(2, size) for i in range(size - n + 1)))


def collocations(
    spark: SparkSession,
    docs: DataFrame,
    least: int = 10,
    longest: int = 3,
    contained_percent: int = 50,
    text: str = "text",
    language: str = "lang",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Rows (lang, phrase, a, l, r, n, score) of phrases of 2 to ``longest`` words.

    ``a`` counts the phrase; ``l`` and ``r`` count the two parts it falls into at its weakest
    cut, ``n`` all words of the language.  The score is a * a / (l * r) in millionths, rounded
    down: a million where neither part occurs without the other.  A phrase is left out if a
    longer one that contains it is itself frequent and accounts for ``contained_percent`` of
    its occurrences.

    Capital letters A-Z count as small ones.  A null language is ``und``; null, empty and
    blank texts have no phrases; repeated rows count each time.  An empty table gives no rows.
    """
    counts = materialize(spark, frequent_phrases(spark, docs, least, longest, text, language, chunk_bytes), "phrases")
    found = counts.filter(F.col("size") >= 2).withColumnRenamed("count", "a")

    words = F.split("phrase", " ")
    cuts = F.transform(
        F.sequence(F.lit(1), F.col("size") - 1),
        lambda k: F.struct(
            k.alias("cut"),
            F.array_join(F.slice(words, F.lit(1), k), " ").alias("left"),
            F.array_join(F.slice(words, k + 1, F.col("size") - k), " ").alias("right"),
        ),
    )
    cut = found.select("lang", "phrase", "a", F.inline(cuts))
    cut = _with_count(_with_count(cut, counts, "left", "l"), counts, "right", "r")
    # Products of counts pass 64 bits, so they are whole decimals.
    wide = {c: F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r")}
    cut = cut.withColumns({f"wide_{c}": x for c, x in wide.items()})
    cut = cut.withColumn("score", F.expr("(wide_a * wide_a * 1000000BD) div (wide_l * wide_r)"))
    weakest = cut.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("weakest"))

    longer = [
        found.filter(F.col("size") == size).select("lang", F.explode(_inner(F.col("phrase"), size)).alias("phrase"), "a")
        for size in range(3, longest + 1)
    ]
    scored = weakest.select("lang", "phrase", "weakest.*")
    if longer:
        around = reduce(DataFrame.union, longer).groupBy("lang", "phrase").agg(F.max("a").alias("around"))
        scored = scored.join(around, ["lang", "phrase"], "left").filter(
            F.col("around").isNull() | (100 * F.col("around") < contained_percent * F.col("a"))
        )
    total = counts.filter(F.col("size") == 0).select("lang", F.col("count").alias("n"))
    return scored.join(bounded_broadcast(total), "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def best_of_each_language(phrases: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` best collocations of each language, ranked from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)
