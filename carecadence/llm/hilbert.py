"""Shards along a Hilbert curve through the metadata, so that files can be skipped.

Several columns are quantised to equal-count levels and become the axes of a grid.  The
Hilbert curve visits neighbouring cells one after the other, so a run of it is narrow in every
axis at once, and readers that filter on any of the columns skip most files by their
statistics.  The curve is cut into runs whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carecadence.llm.columns import let
from carecadence.llm.ranges import free_name, numbered

LEVEL_BITS = 4
#: Ranges of values that the levels of a text column are put together from.
TEXT_RANGES = 128


def _text_limits(df: DataFrame, column: str, levels: int) -> list[str]:
    """Texts that part the rows of a column into levels of about equal counts, by whole values.

    The different values are sorted into ranges, and limits lie between ranges, so the driver gets
    one value per range, however many there are.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranges = counts.repartitionByRange(TEXT_RANGES, "value").groupBy(F.spark_partition_id()).agg(F.max("value").alias("top"), F.sum("n").alias("n"))
    tops = sorted(ranges.select("top", "n").collect(), key=lambda r: r["top"].encode())
    total, seen, limits = sum(r["n"] for r in tops), 0, []
    for r in tops[:-1]:
        before, seen = seen, seen + r["n"]
        if seen * levels // total > before * levels // total:
            limits.append(r["top"])
    return limits


def levels(df: DataFrame, columns: list[str], bits: int = LEVEL_BITS) -> list[Column]:
    """For each column, which of 2**bits levels of about equal row counts a row is on.

    The driver gets 2**bits - 1 limits per column.  Nulls are on the lowest level.
    """
    texts = {c: _text_limits(df, c, 1 << bits) for c in columns if isinstance(df.schema[c].dataType, StringType)}
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    numbers = [c for c in columns if c not in texts]
    found = {}
    if numbers:
        limits = df.agg(*(F.percentile_approx(F.col(c).cast("double"), steps, 10_000).alias(f"limits_{i}") for i, c in enumerate(numbers))).first()
        found = dict(zip(numbers, limits))
    return [
        _level(F.col(c), texts[c], "string") if c in texts else _level(F.col(c).cast("double"), found[c] or [], "double")
        for c in columns
    ]


def _level(value: Column, limits: list, kind: str) -> Column:
    """How many limits lie below the value."""
    bounds = F.array(*map(F.lit, limits)).cast(f"array<{kind}>")
    return F.coalesce(let(value, lambda x: F.size(F.filter(bounds, lambda limit: limit < x))), F.lit(0))


def hilbert_index(axes: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell, given by integers below 2**bits."""
    n = len(axes)
    turns = F.array(
        *(F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis")) for b in range(bits - 1, 0, -1) for i in range(n))
    )

    def turn(x: Column, step: Column) -> Column:
        """Mirror the first axis, or swap it with another, below one bit."""
        low = step["bit"] - 1
        first, other = F.get(x, F.lit(0)), F.get(x, step["axis"])
        mirrored = other.bitwiseAND(step["bit"]) != 0
        swapped = first.bitwiseXOR(other).bitwiseAND(low)
        return F.transform(
            x,
            lambda v, j: F.when(j == 0, v.bitwiseXOR(F.when(mirrored, low).otherwise(swapped)))
            .when((j == step["axis"]) & ~mirrored, v.bitwiseXOR(swapped))
            .otherwise(v),
        )

    def gray(x: Column) -> Column:
        sums = [F.get(x, F.lit(0))]
        for i in range(1, n):
            sums.append(sums[-1].bitwiseXOR(F.get(x, F.lit(i))))
        return F.array(*sums)

    def interleave(x: Column) -> Column:
        last, flip = F.get(x, F.lit(n - 1)), F.lit(0)
        for b in range(1, bits):
            flip = flip.bitwiseXOR(F.when(last.bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0)))

        def spread(t: Column) -> Column:
            total = F.lit(0).cast("long")
            for b in range(bits):
                for i in range(n):
                    bit = F.shiftright(F.get(x, F.lit(i)).bitwiseXOR(t), b).bitwiseAND(F.lit(1)).cast("long")
                    total = total + F.shiftleft(bit, b * n + n - 1 - i)
            return total

        return let(flip, spread)

    cell = F.array(*(a.cast("int") for a in axes))
    turned = F.aggregate(turns, cell, turn) if bits > 1 else cell
    return let(let(turned, gray), interleave)


def shard_along_curve(df: DataFrame, columns: list[str], shards: int, order: list[str], bits: int = LEVEL_BITS) -> DataFrame:
    """``df`` with shard (0 to shards - 1) and slot (0, 1, ... within the shard).

    Shards are runs of the curve through ``columns``; their row counts differ by one at most.
    Rows of one cell are ordered by the columns ``order``, which should tell them apart.  There are at most
    2**(bits * len(columns)) cells, and only their counts meet in one task.  Input columns
    named shard or slot are replaced.
    """
    df = df.drop(*(c for c in df.columns if c.lower() in ("shard", "slot")))
    curve, place = free_name(df, "curve"), free_name(df, "place")
    total = max(df.count(), 1)
    placed = numbered(df.withColumn(curve, hilbert_index(levels(df, columns, bits), bits)), [], curve, order, place)
    shard = F.expr(f"{place} * {shards} div {total}")
    slot = F.col(place) - F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", slot.cast("long")).drop(curve, place)


def write_shards(sharded: DataFrame, path: str, files: int) -> None:
    """Write shards as folders of about ``files`` Parquet files in all, in curve order."""
    (
        sharded.repartitionByRange(files, "shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
