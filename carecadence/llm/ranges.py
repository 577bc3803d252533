"""Cutting a table into ordered ranges of about equal size, without sorting it."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecadence.operators.relational import null_safe_join


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_bytes(df: DataFrame, text: str) -> int:
    """UTF-8 bytes of a text column over all rows."""
    return df.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0


def with_range(df: DataFrame, number: str, parts: int, name: str) -> DataFrame:
    """``df`` with column ``name``: which of about ``parts`` ranges of ``number`` a row is in.

    Ranges are numbered from 0 in ascending order and hold about as many rows each; equal
    numbers share one.  Nulls get a number above all others.  The limits are approximate
    quantiles over all rows, so the driver holds one number per range.
    """
    cuts = []
    if parts > 1:
        exact = df.select(F.col(number).cast("double").alias("x"))
        cuts = exact.approxQuantile("x", [i / parts for i in range(1, parts)], 1 / (8 * parts))
    limits = [-math.inf, *sorted(set(cuts) or {0.0}), math.inf]
    source = free_name(df, "number")
    ranged = Bucketizer(splits=limits, inputCol=source, outputCol=name, handleInvalid="keep")
    return (
        ranged.transform(df.withColumn(source, F.col(number).cast("double")))
        .withColumn(name, F.col(name).cast("int"))
        .drop(source)
    )


def numbered(df: DataFrame, group: list[str], cell: str, order: list[str], name: str) -> DataFrame:
    """``df`` with column ``name``: the row's number from 0 within ``group``, by ``cell``, ``order``.

    Every group is cut into cells, so that no task has to number a whole group: rows are
    numbered within their cell, and the rows of all earlier cells are added.  The cells of
    one group must be few enough for a single window, as their counts are summed there.
    """
    before = free_name(df, "before")
    counts = df.groupBy(*group, cell).agg(F.count(F.lit(1)).alias(before))
    earlier = Window.partitionBy(*group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    inside = F.row_number().over(Window.partitionBy(*group, cell).orderBy(*order))
    numbered_rows = df.withColumn(name, inside.cast("long"))
    joined = null_safe_join(numbered_rows, counts, [*group, cell], "left")
    return joined.withColumn(name, F.col(name) - 1 + F.col(before)).drop(before)
