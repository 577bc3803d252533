"""Merkle manifests: one root digest for a data set, and for every row a proof that it is in it.

The rows of a group are the leaves of a tree.  At each level every ``FANOUT`` consecutive nodes
become one, the digest of their digests; the roots of all groups are the leaves of one more tree.
A proof holds a row's siblings at every level, so whoever has the row and the root digest can
check it without reading any other row.

A group is cut into blocks of whole subtrees, each worked out in one task.  The levels above are
a butterfly exchange: in each round the blocks at the same place in ``FANOUT`` neighbouring
subtrees swap the digests of these subtrees, and all of them hash the common parent.  After the
last round every block knows the root and its siblings on the way there, so nothing has to be
handed down again.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from carecadence.llm.ranges import free_name
from carecadence.operators.relational import bounded_broadcast, null_safe_join
from carecadence.session import materialize

FANOUT = 8
#: Levels of the tree inside one block; a block has FANOUT to this power leaves.
BLOCK_LEVELS = 4
#: Characters of a digest in hexadecimal.
DIGEST = 64

#: A step of a proof: how many siblings stand to the left, and all their digests in order.
STEPS = ArrayType(StructType([StructField("place", IntegerType()), StructField("siblings", StringType())]))
RESULTS = ["subroot", "root", "proof"]


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column | str) -> Column:
    """The digest of a row: every value with its length in bytes, a null as a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)))


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and the siblings in its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf

    def up(node: Column, step: Column) -> Column:
        left = step["place"] * DIGEST
        return digest(F.concat(F.substr(step["siblings"], F.lit(1), left), node, F.substr(step["siblings"], left + 1)))

    return F.aggregate(proof, leaf, up)


def _subtree(nodes: list[str], levels: int | None) -> tuple[str, list[list[tuple[int, str]]]]:
    """The top of a tree over ``nodes`` and each node's way there, ``levels`` up or to one node."""
    ways: list[list[tuple[int, str]]] = [[] for _ in nodes]
    width = 1
    while len(nodes) > 1 if levels is None else levels > 0:
        parents = []
        for first in range(0, len(nodes), FANOUT):
            run = nodes[first : first + FANOUT]
            parents.append(sha256("".join(run).encode()).hexdigest())
            for place in range(len(run)):
                step = (place, "".join(run[:place] + run[place + 1 :]))
                for way in ways[(first + place) * width : (first + place + 1) * width]:
                    way.append(step)
        nodes, width = parents, width * FANOUT
        levels = None if levels is None else levels - 1
    return nodes[0], ways


def _ranked(spark: SparkSession, rows: DataFrame, group: str, order: list[str], rank: str, total: str) -> DataFrame:
    """``rows`` with their number from 0 within the group, and the size of the group.

    Rows are sorted by ranges and written once; each range then only needs to know how many
    rows of its group the earlier ranges hold.  So a group may span any number of tasks.
    """
    part, row, first, before = (free_name(rows, n) for n in ("part", "row", "first_row", "rows_before"))
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered = ordered.withColumns({part: F.spark_partition_id(), row: F.monotonically_increasing_id()})
    ordered = materialize(spark, ordered, "ordered-leaves")
    ranges = ordered.groupBy(group, part).agg(F.count(F.lit(1)).alias(total), F.min(row).alias(first))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn(before, F.coalesce(F.sum(total).over(earlier), F.lit(0))).withColumn(total, F.sum(total).over(whole))
    joined = null_safe_join(ordered, ranges, [group, part], "inner")
    return joined.withColumn(rank, F.col(row) - F.col(first) + F.col(before)).drop(part, row, first, before)


def _exchange(blocks: DataFrame, group: str, rounds: int) -> DataFrame:
    """Lets blocks (group, block, blocks, node, way) swap digests until each knows the root."""
    for r in range(rounds):
        reach = FANOUT**r
        subtree, inside = F.floor(F.col("block") / reach), F.col("block") % reach
        # The last subtree may lack blocks; those it has answer in their place.
        size = F.least(F.lit(reach), F.col("blocks") - subtree * reach)
        sent = blocks.withColumns({"subtree": subtree, "at": F.explode(F.sequence(inside, F.lit(reach - 1).cast("long"), size))})
        own = F.when(F.col("at") == inside, F.struct("block", "way", (F.col("subtree") % FANOUT).cast("int").alias("place")))
        met = sent.groupBy(group, "blocks", F.floor(F.col("subtree") / FANOUT).alias("parent"), "at").agg(
            F.array_sort(F.collect_list(F.struct("subtree", "node"))).alias("met"), F.collect_list(own).alias("members")
        )
        nodes = F.transform("met", lambda x: x["node"])
        met = met.select(group, "blocks", nodes.alias("nodes"), F.explode("members").alias("m"))
        others = F.filter("nodes", lambda _, i: i != F.col("m.place"))
        step = F.struct(F.col("m.place").alias("place"), F.array_join(others, "").alias("siblings"))
        climbs = F.col("blocks") > reach  # otherwise this group has reached its root already
        blocks = met.select(
            group,
            F.col("m.block").alias("block"),
            "blocks",
            F.when(climbs, digest(F.array_join("nodes", ""))).otherwise(F.col("nodes")[0]).alias("node"),
            F.when(climbs, F.concat("m.way", F.array(step))).otherwise(F.col("m.way")).alias("way"),
        )
    return blocks


def _trees(spark: SparkSession, rows: DataFrame, leaf: str, group: str, order: list[str], top: str, proof: str) -> DataFrame:
    """``rows`` with the root of their group's tree and the proof that leads there."""
    rank, total, block = (free_name(rows, n) for n in ("rank", "leaves", "block"))
    leaves, columns = FANOUT**BLOCK_LEVELS, rows.columns
    ranked = _ranked(spark, rows, group, [*order, leaf], rank, total).withColumn(block, F.floor(F.col(rank) / leaves))

    def subtree(table: pa.Table) -> tuple[pa.Table, str, list]:
        table = table.sort_by(rank)
        levels = BLOCK_LEVELS if table[total][0].as_py() > leaves else None
        return table, *_subtree(table[leaf].to_pylist(), levels)

    def summit(table: pa.Table) -> pa.Table:
        table, node, _ = subtree(table)
        blocks = -(-table[total][0].as_py() // leaves)
        return table.slice(0, 1).select([group, block]).append_column("blocks", [[blocks]]).append_column("node", [[node]])

    def prove(table: pa.Table) -> pa.Table:
        table, _, ways = subtree(table)
        upper = [(s["place"], s["siblings"]) for s in table["way"][0].as_py()]
        steps = [[{"place": place, "siblings": siblings} for place, siblings in way + upper] for way in ways]
        kind = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.string())]))
        return table.select(columns).append_column(top, table["node"]).append_column(proof, pa.array(steps, kind))

    key = rows.schema[group]
    spanned = StructType([key, *ranked.select(block).schema.fields]).add("blocks", "long").add("node", "string")
    summits = ranked.select(group, block, rank, total, leaf).groupBy(group, block).applyInArrow(summit, spanned)
    summits = materialize(spark, summits.withColumnRenamed(block, "block").withColumn("way", F.array().cast(STEPS)), "subtree-roots")
    widest = summits.agg(F.max("blocks")).first()[0] or 1
    rounds = 0
    while FANOUT**rounds < widest:
        rounds += 1
    known = _exchange(summits, group, rounds).select(group, F.col("block").alias(block), "node", "way")
    proved = StructType([*rows.schema.fields, StructField(top, StringType())]).add(proof, STEPS)
    return null_safe_join(ranked, known, [group, block], "inner").groupBy(group, block).applyInArrow(prove, proved)


def build_manifest(spark: SparkSession, rows: DataFrame, leaf: str = "leaf", group: str = "lang", order: str = "doc_id") -> DataFrame:
    """``rows`` with subroot, root and proof.

    ``leaf`` is the digest of a row (see :func:`row_digest`).  The leaves of a group stand in
    ascending ``order``, groups in ascending order of their name; nulls come first in both, and
    rows with equal keys are ordered by their digest.  A group of one row has that leaf as its
    subroot.  ``fold(leaf, proof)`` gives ``root`` exactly if the leaf is unchanged.

    Input columns of the added names are replaced.  An empty table gives no rows.
    """
    rows = rows.drop(*(c for c in rows.columns if c.lower() in RESULTS))
    lower = free_name(rows, "lower_proof")
    trees = materialize(spark, _trees(spark, rows, leaf, group, [order], "subroot", lower), "group-trees")
    tops = trees.select(group, "subroot").distinct().withColumn("all", F.lit(0))
    tops = _trees(spark, tops, "subroot", "all", [group], "root", "upper_proof").drop("all", "subroot")
    joined = null_safe_join(trees, bounded_broadcast(tops), [group], "inner")
    return joined.withColumn("proof", F.concat(lower, "upper_proof")).select(*rows.columns, *RESULTS)
