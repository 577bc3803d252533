"""Reading source tables with declared schemas.

Spark fills a declared column that a Parquet file lacks with NULLs and would silently give
wrong reports, so every read first compares the stored schema with the declared one and fails
on a missing column or a type that cannot be read as declared.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecadence.operators.relational import union_all
from carecadence.sources.schemas import SOURCE_SCHEMAS, VOIDABLE

# Stored types that can be read as the declared type without loss.
_WIDENINGS: dict[type, tuple[type, ...]] = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.TimestampNTZType: (T.TimestampNTZType,),
    T.DateType: (T.DateType,),
    T.StringType: (T.StringType,),
}


# From so many stored rows on, joins of a table are dealt over all shuffle partitions.
LARGE_TABLE_ROWS = 5_000_000

# Whole histories of such a table get a partition for so many of its stored rows, or more.
HISTORY_PARTITION_ROWS = 500_000


class SchemaMismatch(ValueError):
    """A source table does not have the columns or types its declaration needs."""


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    have = {f.name.lower(): f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        got = have.get(f.name.lower())
        if got is None:
            problems.append(f"missing column {f.name}")
        elif not isinstance(got, _WIDENINGS.get(type(f.dataType), (type(f.dataType),))):
            problems.append(
                f"column {f.name} is {got.simpleString()}, declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source table from ``location`` (a folder of ``<name>.parquet``) as declared.

    The stored schema comes from Parquet footers only; no data is scanned to check it.
    Columns are cast to the declared types, which is a no-op when they already match.
    """
    return as_declared(name, spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet"))


def as_declared(name: str, stored: DataFrame) -> DataFrame:
    """Source table ``name`` with its declared columns and types, or an error if it lacks any."""
    declared = SOURCE_SCHEMAS[name]
    check_schema(name, stored.schema, declared)
    return stored.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]
    )


def scan_table(
    spark: SparkSession, location: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read table ``name`` (``<location>/<name>.parquet``).

    Source tables get their declared schema checked and applied; other tables are read as
    stored, or cast to ``schema`` when one is given.  Reading is lazy: only the columns and
    rows a later plan asks for are scanned.
    """
    if schema is None and name in SOURCE_SCHEMAS:
        return read_source(spark, location, name)
    df = spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Sources:
    """The bundle of source tables one run reads, loaded lazily and once each.

    ``frames`` can be pre-filled with DataFrames (for example streams, or rows a caller has
    cleaned), in which case ``location`` is not read for those tables.
    """

    spark: SparkSession
    location: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    _rows: dict[str, int] = field(default_factory=dict, repr=False)

    @classmethod
    def named(cls, spark: SparkSession, database: str) -> "Sources":
        """The source tables of a catalog database, read by name.

        All of them are looked up and compared with their declared schemas at once, so a
        missing table or column is an error before anything runs.
        """
        return cls(spark, None, {name: as_declared(name, spark.table(f"`{database}`.`{name}`")) for name in SOURCE_SCHEMAS})

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.location is None:
                raise KeyError(f"no source location and no frame for {name}")
            self.frames[name] = read_source(self.spark, self.location, name)
        return self.frames[name]

    def spread(self, df: DataFrame, name: str, *keys: str) -> DataFrame:
        """``df`` dealt by ``keys`` over all shuffle partitions if table ``name`` is large.

        Spark merges shuffle partitions by their compressed size.  Ids and dates take up many
        times that in a task, so of a large table a few tasks would hold far too much.  It keeps
        partitions whose number is given.  The table is counted once, from its file footers.
        """
        rows = self._stored_rows(name)
        return df.repartition(self._partitions(), *keys) if rows >= LARGE_TABLE_ROWS else df

    def spread_history(self, df: DataFrame, name: str, *keys: str) -> DataFrame:
        """Like :meth:`spread`, for rows of all time: the partitions grow in number with the table.

        So a task holds no more of a larger table, however few shuffle partitions are set.
        """
        rows = self._stored_rows(name)
        n = max(self._partitions(), math.ceil(rows / HISTORY_PARTITION_ROWS))
        return df.repartition(n, *keys) if rows >= LARGE_TABLE_ROWS else df

    def _partitions(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _stored_rows(self, name: str) -> int:
        if name not in self._rows:
            self._rows[name] = self.table(name).count()
        return self._rows[name]

    def replace(self, **frames: DataFrame) -> "Sources":
        """A copy of this bundle with some tables swapped for other DataFrames."""
        merged = dict(self.frames)
        merged.update(frames)
        return Sources(self.spark, self.location, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def source_summary(src: Sources) -> DataFrame:
    """One row per source table: rows stored and rows live (voided = 0).

    Each table is counted by one aggregate over its own scan, so the count runs on the
    executors; the ten one-row results are unioned.
    """
    parts = []
    for name in SOURCE_SCHEMAS:
        df = src.table(name)
        live = (
            F.count_if(F.col("voided") == 0) if name in VOIDABLE else F.count(F.lit(1))
        )
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), live.alias("live_count")).select(
                F.lit(name).alias("table_name"), "row_count", "live_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``: rows, rows with a value, different values, and characters.

    Text is compared exactly.  ``characters`` adds up the code points of a text column and is
    NULL for other types.  An empty table has its rows too, with zeros.  Each column is read and
    counted on its own, so a task holds the different values of one column, not of all.
    """

    def profile(f: T.StructField) -> DataFrame:
        characters = F.coalesce(F.sum(F.length(f.name)), F.lit(0)) if isinstance(f.dataType, T.StringType) else F.lit(None)
        return df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(f.name).alias("filled"),
            F.count_distinct(f.name).alias("distinct_values"),
            characters.cast("bigint").alias("characters"),
        ).select(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), "*")

    return union_all([profile(f) for f in df.schema.fields])
