"""Bringing tables over from another database through its text exports.

The format is the plain text dump that database copy commands write: one row per line, columns
between tabs, ``\\N`` for NULL, and a backslash before letters that stand for control characters.
So an empty text and a NULL differ, and line breaks inside a text stay inside their row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecadence.operators.relational import union_all
from carecadence.sources.reader import column_profile
from carecadence.sources.schemas import SOURCE_SCHEMAS
from carecadence.sources.store import ReportStore

NULL = r"\N"
#: Control characters and the letters that stand for them behind a backslash.
ESCAPES = {"\b": "b", "\t": "t", "\n": "n", "\v": "v", "\f": "f", "\r": "r"}


def unescape(field: Column) -> Column:
    """The text that an exported field stands for.

    Doubled backslashes are taken out first, so that every backslash left starts an escape.
    """

    def controls(part: Column) -> Column:
        for char, letter in ESCAPES.items():
            part = F.replace(part, F.lit(f"\\{letter}"), F.lit(char))
        return part

    return F.array_join(F.transform(F.split(field, r"\\\\", -1), controls), "\\")


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of one exported table, with the declared columns and types.

    A field that is no value of its column's type stops the import.
    """
    lines = spark.read.text(path, lineSep="\n").select(F.split("value", "\t", -1).alias("fields"))
    # The check stands in the column itself: as a filter it would split every line once more.
    wrong = F.raise_error(F.lit(f"{path}: a row doesn't have {len(schema)} columns"))
    lines = lines.select(F.when(F.size("fields") == len(schema), F.col("fields")).otherwise(wrong).alias("fields"))
    columns = []
    for i, f in enumerate(schema.fields):
        field = F.col("fields")[i]
        text = F.when(F.contains(field, F.lit("\\")), unescape(field)).otherwise(field)
        columns.append(F.when(field != NULL, text).cast(f.dataType).alias(f.name))
    return lines.select(columns)


def import_tables(spark: SparkSession, exports: str, store: ReportStore, names: list[str] | None = None) -> DataFrame:
    """Replace the chosen source tables in ``store`` by their exports ``<exports>/<name>.tsv``.

    Other tables of the store stay as they are.  Returns the profile of each imported column,
    measured on the store's tables.
    """
    names = list(SOURCE_SCHEMAS) if names is None else names
    store.hold()
    imported = {}
    for name in names:
        imported[name] = store.publish(name, read_export(spark, f"{exports.rstrip('/')}/{name}.tsv", SOURCE_SCHEMAS[name]))
        store.clear_superseded(name)
    return union_all([column_profile(store.read_entry(imported[name]), name) for name in names])
