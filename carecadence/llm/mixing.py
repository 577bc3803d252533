"""Mixing sources to target weights by fair scheduling.

Every source is cut into blocks of documents.  Block number i of a source with weight w is
released at slot floor(i / w) and due at slot ceil((i + 1) / w); each slot takes the released
block that is due first.  So at any point of the mix a source has had its weighted share of
the slots, give or take less than one block, however long the mix is.

Weights are kept as exact fractions, so nothing adds up over time.  When a source runs out,
the others go on by their own weights, in a new phase.  Sources of a single block take turns at
the share of all of them together, heaviest first, so very many of them cost no more than one.

The state of the schedule is the number of blocks that each source has given.  One pass over the
slots notes it at regular distances, and the stretches in between are then worked out side by side.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecadence.llm.ranges import free_name, numbered
from carecadence.operators.relational import bounded_broadcast

BLOCK_DOCS = 16
#: Slots that one task works out at a time.
STRETCH_SLOTS = 100_000
#: Slots up to which their table is sent to every executor instead of being shuffled.
BROADCAST_SLOTS = 500_000
#: Documents of one source that are numbered in one task, about.
CELL_DOCS = 5_000


@dataclass(frozen=True)
class Stretch:
    """Where the schedule stands at a slot: blocks given by each source, all in all and in this
    phase, and documents that short last blocks have lacked so far."""

    first_slot: int
    done: list[int]
    in_phase: list[int]
    lacked: int


def whole_weights(weights: list) -> list[int]:
    """Whole numbers in exactly the same proportions."""
    exact = [Fraction(w) for w in weights]
    common = math.lcm(*(w.denominator for w in exact))
    whole = [int(w * common) for w in exact]
    least = math.gcd(*whole)
    return [w // least for w in whole]


def turns(weights: list[int], given: dict[int, int]) -> Iterator[int]:
    """The source of each slot, from where the sources in ``given`` have had so many blocks."""
    total, slot = sum(weights[s] for s in given), sum(given.values())
    waiting = [(i * total // weights[s], s, i) for s, i in given.items()]
    heapq.heapify(waiting)
    ready: list = []
    while True:
        while waiting and waiting[0][0] <= slot:
            _, s, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(i + 1) * total // weights[s]), s, i))
        _, s, i = heapq.heappop(ready)
        yield s
        slot += 1
        heapq.heappush(waiting, ((i + 1) * total // weights[s], s, i + 1))


@dataclass(frozen=True)
class Schedule:
    """Sources with their blocks, exact weights, and documents that each last block lacks.

    ``members`` are the sources of a single block; the last entry of each list stands for them.
    """

    blocks: list[int]
    weights: list[int]
    lacks: list[int]
    members: list[int]

    @classmethod
    def of(cls, sizes: list[int], weights: list[int], block_docs: int) -> "Schedule":
        blocks, lacks = [-(-n // block_docs) for n in sizes], [-n % block_docs for n in sizes]
        members = sorted((s for s, n in enumerate(blocks) if n == 1), key=lambda s: -weights[s])
        alone = [0 if n == 1 else n for n in blocks]
        return cls([*alone, len(members)], [*weights, sum(weights[s] for s in members)], lacks, members)

    def start(self) -> Stretch:
        return Stretch(0, [0] * len(self.blocks), [0] * len(self.blocks), 0)

    def slots(self, at: Stretch) -> Iterator[tuple[int, int, int, Callable[[], Stretch]]]:
        """From a known state on, each slot's source, block and documents lacked before it.

        The function that comes along tells the state behind the slot.
        """
        slot, done, given, lacked = at.first_slot, list(at.done), list(at.in_phase), at.lacked
        group = len(self.blocks) - 1

        def state() -> Stretch:
            return Stretch(slot, list(done), list(given), lacked)

        left = [s for s, n in enumerate(self.blocks) if done[s] < n]
        while left:
            for s in turns(self.weights, {s: given[s] for s in left}):
                source, block = (self.members[done[s]], 0) if s == group else (s, done[s])
                before = lacked
                slot, done[s], given[s] = slot + 1, done[s] + 1, given[s] + 1
                ended = done[s] == self.blocks[s]
                if ended or s == group:
                    lacked += self.lacks[source]
                if ended:
                    left.remove(s)
                    given = [0] * len(given)
                yield source, block, before, state
                if ended:
                    break


def stretches(schedule: Schedule, length: int = STRETCH_SLOTS) -> list[Stretch]:
    """The state of a schedule at every ``length``-th slot."""
    plan = [schedule.start()]
    for i, (*_, state) in enumerate(schedule.slots(plan[0]), 1):
        if i % length == 0:
            plan.append(state())
    return plan


def slot_table(spark: SparkSession, schedule: Schedule, length: int = STRETCH_SLOTS) -> DataFrame:
    """The source (by number) and block of every slot, and the documents lacked before it."""
    rows = [(p.first_slot, p.done, p.in_phase, p.lacked) for p in stretches(schedule, length)]

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = Stretch(**row)
                found = [slot[:3] for slot in islice(schedule.slots(at), length)]
                sources, blocks, lacked = zip(*found) if found else ((), (), ())
                slots = range(at.first_slot, at.first_slot + len(found))
                columns = [pa.array(sources, pa.int32()), *(pa.array(c, pa.int64()) for c in (blocks, slots, lacked))]
                yield pa.RecordBatch.from_arrays(columns, ["turn", "block", "slot", "lacked"])

    states = spark.createDataFrame(rows, "first_slot long, done array<long>, in_phase array<long>, lacked long")
    return states.mapInArrow(work_out, "turn int, block long, slot long, lacked long")


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: dict | None = None,
    source: str = "source",
    doc_id: str = "doc_id",
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """``docs`` with block, slot and position: where each document stands in the mix.

    block counts the blocks of a source, slot those of the mix, and position the documents.
    ``weights`` gives the wanted share of each source; without it, the square root of its
    size, so that small sources are met early and often.  A source without a weight, like the
    null source, gets the smallest given one.  Every row stays, once: weights decide the
    order, not the amount.  Within a source, documents are in a pseudo-random order.  The
    driver counts through the slots once, and holds a few numbers per source and stretch.
    Input columns of the added names are replaced.
    """
    docs = docs.drop(*(c for c in docs.columns if c.lower() in ("block", "slot", "position")))
    sizes = {s: n for s, n in docs.groupBy(source).count().collect()}
    if not sizes:
        return docs.selectExpr("*", "0L AS block", "0L AS slot", "0L AS position")
    sources = sorted(sizes, key=lambda s: (s is None, str(s)))
    given = {s: w for s, w in (weights or {}).items() if w > 0}
    share = whole_weights([given.get(s, min(given.values())) if given else sizes[s] ** 0.5 for s in sources])
    schedule = Schedule.of([sizes[s] for s in sources], share, block_docs)

    cell, number, order = (free_name(docs, n) for n in ("cell", "number", "order"))
    cells = 1 + max(sizes.values()) // CELL_DOCS
    dealt = docs.withColumn(order, F.xxhash64(doc_id)).withColumn(cell, F.pmod(order, F.lit(cells)))
    placed = numbered(dealt, [source], cell, [order, doc_id], number).drop(cell, order)

    of, block, lacked = (free_name(placed, n) for n in ("of", "of_block", "lacked"))
    kind = docs.schema[source].dataType.simpleString()
    names = spark.createDataFrame(list(enumerate(sources)), f"turn int, `{of}` {kind}")
    table = slot_table(spark, schedule).withColumnsRenamed({"block": block, "lacked": lacked})
    table = table.join(bounded_broadcast(names), "turn").drop("turn")
    if sum(schedule.blocks) <= BROADCAST_SLOTS:
        table = F.broadcast(table)
    placed = placed.withColumn("block", F.expr(f"{number} div {block_docs}"))
    placed = placed.join(table, F.col(source).eqNullSafe(F.col(of)) & (F.col("block") == F.col(block)))
    # Only the last block of a source can be short; later documents move up by what it lacks.
    position = F.col("slot") * block_docs + F.pmod(F.col(number), F.lit(block_docs)) - F.col(lacked)
    return placed.withColumn("position", position.cast("long")).drop(number, of, block, lacked)


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The rows in order of position, over as many partitions as Spark is set to."""
    return mixed.repartitionByRange("position").sortWithinPartitions("position")
