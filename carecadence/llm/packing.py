"""Packs documents into training sequences of a fixed length with as little waste as possible.

Best-fit decreasing takes the longest documents first and puts each into the fullest sequence
that still has room.  Documents of one length are alike to it, so the places are planned from
the number of documents of each length: a plan of a thousand rows at most for sequences of a
thousand tokens, whatever the size of the corpus.  Every document then looks up its place by
its length and its number among documents of that length.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from carecadence.llm.byte_bpe import SPLIT_PATTERN
from carecadence.llm.ranges import free_name
from carecadence.operators.relational import bounded_broadcast
from carecadence.session import materialize

SEQUENCE_TOKENS = 1024
#: Characters that are encoded at a time.
BLOCK_CHARS = 1 << 20

RESULTS = ["piece", "start", "length", "token_ids", "sequence_id", "offset"]


class TightestFit:
    """A segment tree over the remaining capacities of open sequences.

    A leaf stands for one capacity and is set while a sequence with just that much room is
    open; a parent is set if one of its two children is.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = bytearray(2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        at = self.leaves + room
        self.open[at] = is_open
        while at > 1:
            at >>= 1
            self.open[at] = self.open[2 * at] | self.open[2 * at + 1]

    def find(self, length: int) -> int | None:
        """The least room that is at least ``length``, or None."""
        at = self.leaves + length
        while not self.open[at]:
            while at & 1:  # a right child: go up until there is a sibling to the right
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        return at - self.leaves


@dataclass
class Plan:
    """Where the documents of each length go, in runs of documents with consecutive numbers.

    The documents of a run fill sequences one after another, ``per_sequence`` into each, from
    the same offset on.
    """

    length: list[int] = field(default_factory=list)
    first: list[int] = field(default_factory=list)
    sequence: list[int] = field(default_factory=list)
    per_sequence: list[int] = field(default_factory=list)
    offset: list[int] = field(default_factory=list)

    def add(self, *run: int) -> None:
        for column, value in zip((self.length, self.first, self.sequence, self.per_sequence, self.offset), run):
            column.append(value)


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> Plan:
    """Plans the places of ``counts[length]`` documents of every length up to ``capacity``.

    Sequences with equal contents are kept as one group (first number, how many).  A step
    fills a whole group, or splits it into the part that is filled and the rest, so the work
    depends on the number of different lengths, not on that of documents.
    """
    plan, tree = Plan(), TightestFit(capacity)
    groups: dict[int, list[tuple[int, int]]] = {}
    opened = 0

    def keep(room: int, first: int, n: int) -> None:
        if n and room:
            groups.setdefault(room, []).append((first, n))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            room = tree.find(length)
            if room is None:
                room, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            else:
                first, n = groups[room].pop()
                if not groups[room]:
                    tree.mark(room, False)
            each = room // length
            full = min(n, left // each)
            rest = left - full * each if full < n else 0
            plan.add(length, placed, first, each, capacity - room)
            keep(room - each * length, first, full)
            keep(room - rest * length, first + full, 1 if rest else 0)
            used = full + (rest > 0)
            keep(room, first + used, n - used)
            placed += full * each + rest
            left -= full * each + rest
    return plan


def _encoder(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def _encode(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a text, which is cut before blanks that follow a word if it is very long.

    No token of this split pattern has a blank behind another character, so the cuts change
    nothing.
    """
    parts, first = [], 0
    while len(text) - first > BLOCK_CHARS:
        end = first + BLOCK_CHARS
        while end < len(text) and not (text[end] == " " and not text[end - 1].isspace()):
            end += 1
        parts.append(np.array(encoder.encode_ordinary(text[first:end]), "<u4"))
        first = end
    parts.append(np.array(encoder.encode_ordinary(text[first:]), "<u4"))
    return np.concatenate(parts)


def _cut(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Document, number, start and length of every piece; only a first piece is ever short."""
    pieces = -(-lengths // capacity)
    owner = np.repeat(np.arange(len(lengths)), pieces)
    piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    head = (lengths - (pieces - 1) * capacity)[owner]
    start = np.where(piece == 0, 0, head + (piece - 1) * capacity)
    return owner, piece, start, np.where(piece == 0, head, capacity)


def _number(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Numbers equal lengths from ``seen[length]`` on, and counts them there."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    first = np.searchsorted(ordered, ordered)
    numbers = np.empty(len(lengths), np.int64)
    numbers[order] = seen[ordered] + np.arange(len(lengths)) - first
    seen += np.bincount(lengths, minlength=len(seen))
    return numbers


def encode_pieces(
    spark: SparkSession, docs: DataFrame, rank_file: str, end_id: int, capacity: int, text: str = "text"
) -> DataFrame:
    """The token ids of all documents in pieces of at most ``capacity``.

    Also tells which task wrote a piece, and its number among that task's pieces of its length.
    """
    with open(rank_file, "rb") as lines:
        ranks = spark.sparkContext.broadcast(lines.read())
    kept = [c for c in docs.columns if c != text and c.lower() not in RESULTS]
    task, number = free_name(docs, "task"), free_name(docs, "number")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = _encoder(ranks.value), np.zeros(capacity + 1, np.int64)
        me = TaskContext.get().partitionId()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            first = 0
            while first < len(texts):
                ids, held, row = [], 0, first
                while row < len(texts) and held < BLOCK_CHARS:
                    whole = texts[row].as_py() or ""
                    ids.append(np.append(_encode(encoder, whole), np.uint32(end_id)))
                    held, row = held + len(whole), row + 1
                lengths = np.array([len(x) for x in ids])
                owner, piece, start, length = _cut(lengths, capacity)
                flat = np.concatenate(ids).astype("<u4")
                offsets = np.append(0, np.cumsum(length)).astype(np.int64) * 4
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(flat)]
                )
                rows = pa.array(owner + first)
                columns = [batch.column(i).take(rows) for i in range(batch.num_columns - 1)]
                columns += [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64())]
                columns += [packed.cast(pa.binary()), pa.array(np.full(len(owner), me), pa.int32()), pa.array(_number(length, seen))]
                yield pa.RecordBatch.from_arrays(columns, [*kept, *RESULTS[:4], task, number])
                first = row

    types = [IntegerType(), LongType(), LongType(), BinaryType(), IntegerType(), LongType()]
    added = [StructField(name, kind) for name, kind in zip([*RESULTS[:4], task, number], types)]
    schema = StructType([docs.schema[c] for c in kept] + added)
    return docs.select(*kept, text).mapInArrow(encode, schema)


def pack(
    spark: SparkSession,
    docs: DataFrame,
    rank_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    text: str = "text",
) -> DataFrame:
    """The pieces of ``docs``, each with its place in a sequence of at most ``capacity`` tokens.

    Every document is encoded by the ranks in ``rank_file`` and closed by ``end_id``.  Only one
    that is longer than a sequence is cut, into full pieces behind a first that may be shorter.
    Per piece: piece (from 0), start (its document's tokens before it), length, token_ids (packed,
    four little-endian bytes each), sequence_id and offset (tokens of the sequence before it).

    All columns but the text stay; input columns of the added names are replaced.  A null or
    empty text is ``end_id`` alone.  Repeated rows are packed each, an empty table gives no rows.
    """
    pieces = materialize(spark, encode_pieces(spark, docs, rank_file, end_id, capacity, text), "token-pieces")
    task, number = pieces.columns[-2:]
    counts = pieces.groupBy("length", task).agg(F.count(F.lit(1)).alias("n"))
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit_decreasing(lengths, capacity)

    earlier = Window.partitionBy("length").orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", task, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"))
    # Ascending by length and first number, so that one search finds the run of any document.
    order = np.lexsort((plan.first, plan.length))
    runs = spark.sparkContext.broadcast([np.array(c, np.int64)[order] for c in vars(plan).values()])

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        lengths, firsts, sequences, each, offsets = runs.value
        length, number = length.to_numpy(), number.to_numpy()
        digits = np.int64(1 << 40)
        at = np.searchsorted(lengths * digits + firsts, length * digits + number, side="right") - 1
        inside = number - firsts[at]
        sequence, offset = sequences[at] + inside // each[at], offsets[at] + inside % each[at] * length
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    before = before.withColumnRenamed("n", free_name(pieces, "earlier"))
    placed = pieces.join(bounded_broadcast(before), ["length", task])
    numbered = F.col(placed.columns[-1]) + F.col(number)
    place_name = free_name(placed, "place")
    placed = placed.withColumn(place_name, place("length", numbered))
    kept = [c for c in pieces.columns if c not in (task, number)]
    return placed.select(*kept, f"{place_name}.sequence_id", f"{place_name}.offset")
