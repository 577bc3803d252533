"""Generic relational helpers: live rows, day windows, checked broadcasts, as-of maxima."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every executor.  Facility-sized tables
# (sites, districts, partners, the synced-site list) stay far below it at any scale; anything
# larger is left to a shuffle join.
BROADCAST_ROW_LIMIT = 200_000


def live(df: DataFrame) -> DataFrame:
    """Rows not soft-deleted: voided = 0.  A NULL flag is not live."""
    return df.filter(F.col("voided") == 0)


def midnight(day: dt.date) -> Column:
    """Midnight of ``day`` as a zone-free timestamp literal."""
    return F.lit(day).cast("timestamp_ntz")


def day_between(ts: str, first: dt.date | None, last: dt.date | None) -> Column:
    """The calendar day of timestamp column ``ts`` lies in [first, last].

    Written as a half-open timestamp range so that Parquet row groups are skipped by the
    pushed-down filter.
    """
    cond = F.col(ts).isNotNull()
    if first is not None:
        cond = cond & (F.col(ts) >= midnight(first))
    if last is not None:
        cond = cond & (F.col(ts) < midnight(last + dt.timedelta(days=1)))
    return cond


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``limit`` rows.

    The frame is counted in one small job; the count is the size check.  It is not cached:
    the frames checked here are facility-sized (recomputing them from a pruned, filtered
    scan costs less than a cache entry), and a long-lived session that runs many reports
    would otherwise collect one cache entry per report that nothing ever releases.  Above
    the limit the frame is returned unmarked, so Spark plans a shuffle join instead
    (adaptive execution may still broadcast at run time if the shuffled side is small).
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, keeping one copy of each key column."""
    r = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how in ("left", "inner", "left_outer"):
        return joined.drop(*[f"__r_{k}" for k in keys])
    if how in ("left_semi", "left_anti"):
        return joined
    out = joined
    for k in keys:
        out = out.withColumn(k, F.coalesce(F.col(k), F.col(f"__r_{k}"))).drop(f"__r_{k}")
    return out


def count_labels(
    df: DataFrame, keys: Sequence[str], column: str, labels: Iterable[tuple[str, str]]
) -> DataFrame:
    """Per group of ``keys``, one count column per (output name, label) of ``column``.

    Pivots known labels into columns with filtered counts, which are 0 for an empty cell.
    """
    aggs = [F.count_if(F.col(column) == label).alias(name) for name, label in labels]
    return df.groupBy(*keys).agg(*aggs)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def flag_exists(df: DataFrame, other: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``key`` occurs in ``other``.

    ``other`` is reduced to its distinct keys first (partial aggregation runs before the
    shuffle, so repeated or hot keys reach the join once each); the join cannot fan out.
    """
    keys = other.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _asof(left: DataFrame, right: DataFrame, key: str, on: str, value: str, out: str, later: bool) -> DataFrame:
    """``left`` with the smallest later or the largest earlier ``value`` of the same ``key``.

    Both sides are stacked and reduced to one row per (key, on) before a running minimum or
    maximum goes over them, and its answers are joined back to the left rows.  So no left row is
    paired with every right row of its key, and a key's window holds at most its distinct ``on``
    values, however many rows the key has.

    The stacked rows have column names of their own.  With those of the left side, Spark could
    take an exchange of the stack for one of the left rows in long plans, and reuse the wrong one.
    """
    nothing = F.lit(None).cast(right.schema[value].dataType)
    asked = left.select(F.col(key).alias("__key"), F.col(on).alias("__on"), nothing.alias("__value"))
    known = right.select(F.col(key).alias("__key"), F.col(on).alias("__on"), F.col(value).alias("__value"))
    best = F.min if later else F.max
    moments = (
        asked.union(known)
        .filter(F.col("__key").isNotNull() & F.col("__on").isNotNull())
        .groupBy("__key", "__on")
        .agg(best("__value").alias("__value"))
    )
    order = F.desc("__on") if later else F.asc("__on")
    before = Window.partitionBy("__key").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    found = moments.select("__key", "__on", best("__value").over(before).alias(out))
    return left.join(found, (F.col(key) == F.col("__key")) & (F.col(on) == F.col("__on")), "left").select(*left.columns, out)


def asof_max(left: DataFrame, right: DataFrame, key: str, on: str, value: str, out: str | None = None) -> DataFrame:
    """For each row of ``left``, the largest ``value`` among rows of ``right`` with the same
    ``key`` and ``on`` strictly earlier; NULL when there is none, or when the row's key or
    ``on`` is NULL."""
    return _asof(left, right, key, on, value, out or value, later=False)


def asof_min(left: DataFrame, right: DataFrame, key: str, on: str, value: str, out: str | None = None) -> DataFrame:
    """Like :func:`asof_max`, but the smallest ``value`` among rows with ``on`` strictly later."""
    return _asof(left, right, key, on, value, out or value, later=True)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """One row per day in [start, end], generated by ``spark.range``."""
    n = (end - start).days + 1
    return spark.range(max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    return union_all(frames).distinct()
