"""Near-duplicates by SimHash: fingerprints whose bits differ in few places are linked.

Two 64-bit fingerprints that differ in at most four bits share at least four of their eight
bytes, place for place.  An inverted index leads from bytes at fixed places to the
fingerprints that hold them; within a posting list the shared bytes of each pair are tallied,
pairs below the guaranteed number are dropped, and the bit distance decides on the rest.

The index is keyed by three places at once, so that its lists stay short.  Twenty triples of
places are enough: any four of the eight places contain one of them.  Only distinct
fingerprints are indexed, so copies of a text cost nothing, and a list yields links that hold
its members together, not all of its pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from carecadence.llm import words as W
from carecadence.operators.components import connected_components
from carecadence.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
PLACES = 8

#: Fingerprints whose postings are worked through together in one task.
POSTINGS_PER_TASK = 500_000
#: Posting lists above this size are linked through common neighbours, not pair by pair.
LONG_LIST = 20_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def place_triples() -> list[tuple[int, int, int]]:
    """Triples of byte places such that any four places contain one.

    The places are split into three groups in a ring; a triple lies inside one group, or has
    two places in a group and one in the next.
    """
    group = [p * 3 // PLACES for p in range(PLACES)]
    fits = lambda t: any(
        sum(group[p] == g for p in t) == 3
        or (sum(group[p] == g for p in t) == 2 and sum(group[p] == (g + 1) % 3 for p in t) == 1)
        for g in range(3)
    )
    return [t for t in combinations(range(PLACES), 3) if fits(t)]


def _fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SimHash of each text of a block, from the hashes of its runs of words."""
    found = W.find_words(data, offsets)
    # Words joined by one space each: keep every word and the first byte after it.
    keep = ~W.WHITE[data]
    after = found.ends[found.ends < len(data)]
    text = _LOWER[data]
    text[after[W.WHITE[data[after]]]] = 0x20
    keep[after] = True
    at = np.append(0, np.cumsum(keep))
    starts, ends, text = at[found.starts], at[found.ends], text[keep].tobytes()
    out = np.zeros(len(offsets) - 1, dtype=np.uint64)
    digest = xxhash.xxh64_intdigest
    for i, (a, b) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist())):
        if a == b:
            continue
        size = min(SHINGLE_WORDS, b - a)
        spans = zip(starts[a : b - size + 1].tolist(), ends[a + size - 1 : b].tolist())
        hashes = np.array([digest(text[x:y], SEED) for x, y in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = bits.sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0]
    return out


@F.arrow_udf(LongType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    data, offsets = W.utf8(texts)
    parts = [_fingerprints(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in W.blocks(offsets)]
    return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64), pa.int64())


def _near(x: np.uint64, others: np.ndarray) -> np.ndarray:
    """Which of ``others`` share enough bytes with ``x`` and differ in few enough bits."""
    differ = others ^ x
    shared = (differ.view(np.uint8).reshape(-1, PLACES) == 0).sum(axis=1)
    near = shared >= PLACES - MAX_BITS
    near[near] = np.bitwise_count(differ[near]) <= MAX_BITS
    return near


def _link_short(members: np.ndarray) -> list[np.ndarray]:
    """Links that join all members of a list that are near each other, directly or in steps."""
    links, waiting = [], members
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            x = reached.pop()
            near = _near(x, waiting)
            if near.any():
                found = waiting[near]
                links.append(np.stack([np.full(len(found), x), found]))
                reached += list(found)
                waiting = waiting[~near]
    return links


def _link_long(members: np.ndarray, free: np.ndarray) -> list[np.ndarray]:
    """The same for a long list, in time that grows with its length.

    Two members are near if and only if some value is at most half the distance from each.
    Each member is filed under all such values (only bits outside the shared bytes can
    differ), and members under one value are linked in a chain.
    """
    half = MAX_BITS // 2
    flips = np.array(
        [sum(1 << b for b in bits) for k in range(half + 1) for bits in combinations(free.tolist(), k)], dtype=np.uint64
    )
    parts = 1 + len(members) * len(flips) // 20_000_000
    links = []
    for part in range(parts):
        values, owners = [], []
        for flip in flips:
            value = members ^ flip
            mine = W.scramble(value) % np.uint64(parts) == part
            values.append(value[mine])
            owners.append(members[mine])
        values, owners = np.concatenate(values), np.concatenate(owners)
        order = np.argsort(values, kind="stable")
        values, owners = values[order], owners[order]
        same = values[1:] == values[:-1]
        links.append(np.unique(np.stack([owners[:-1][same], owners[1:][same]]), axis=1))
    return links


def _links(members: np.ndarray, triple: tuple[int, int, int]) -> np.ndarray:
    """Links among fingerprints that share the bytes at three places."""
    mask = np.uint64(sum(0xFF << 8 * p for p in triple))
    members = W.distinct(members)
    members = members[np.argsort(members & mask, kind="stable")]
    keys = members & mask
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    several = np.flatnonzero(np.diff(cuts) > 1)
    free = np.array([b for b in range(64) if b // 8 not in triple])
    links = [np.zeros((2, 0), np.uint64)]
    for a, b in zip(cuts[several].tolist(), cuts[several + 1].tolist()):
        links += _link_short(members[a:b]) if b - a <= LONG_LIST else _link_long(members[a:b], free)
    return np.concatenate(links, axis=1)


def near_links(spark: SparkSession, fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints at most MAX_BITS apart, directly or in steps.

    ``fingerprints`` has one column of distinct 64-bit numbers.  Each is sent once for every
    triple of places, to the task that holds the postings of its bytes there.
    """
    (name,) = fingerprints.columns
    triples = place_triples()
    parts = 1 + fingerprints.count() // POSTINGS_PER_TASK
    masks = F.array(*(F.lit(int(np.uint64(sum(0xFF << 8 * p for p in t)).view(np.int64))) for t in triples))
    filed = fingerprints.select(F.posexplode(masks).alias("triple", "mask"), F.col(name).alias("member")).select(
        "triple", F.pmod(F.xxhash64(F.col("member").bitwiseAND(F.col("mask"))), F.lit(parts)).alias("part"), "member"
    )

    def link(postings: pa.Table) -> pa.Table:
        members = postings["member"].to_numpy().astype(np.int64).view(np.uint64)
        a, b = _links(members, triples[postings["triple"][0].as_py()]).view(np.int64)
        return pa.table({"a": a, "b": b})

    return filed.groupBy("triple", "part").applyInArrow(link, "a bigint, b bigint").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per row of ``docs``.

    Texts are lower-cased (A-Z), cut at white space and hashed by runs of four words, repeats
    included; a shorter text is one run.  Null, empty and blank texts have fingerprint zero
    and are linked like any other.  component_id is the smallest doc_id that can be reached
    over links of at most four differing bits; rows without a doc_id count as members but
    never name a component (a component of such rows alone has a null component_id).
    """
    marked = materialize(spark, docs.select(F.col(doc_id).alias("doc_id"), _fingerprint(F.col(text)).alias("bits")), "simhash")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("least_id"))
    component = connected_components(spark, near_links(spark, distinct.select("bits")))
    grouped = distinct.join(component.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    names = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(names, "component").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that of the smallest doc_id.

    Of several rows with that doc_id one stays.  Rows without a doc_id cannot be told apart,
    so all of them stay.  Columns are unchanged.
    """
    kept = (
        near_duplicates(spark, docs, doc_id, text)
        .filter(F.col("doc_id") == F.col("component_id"))
        .select(F.col("doc_id").alias(doc_id))
        .distinct()
    )
    known = docs.filter(F.col(doc_id).isNotNull()).join(kept, doc_id, "left_semi").dropDuplicates([doc_id])
    return known.select(docs.columns).unionByName(docs.filter(F.col(doc_id).isNull()))
