"""Importing text exports. All rows are made up for the test."""

from __future__ import annotations

import os

import pytest

from carecadence.sources.schemas import SOURCE_SCHEMAS
from carecadence.sources.text_import import read_export
from tests.conftest import bag, scratch_dir, spark


def _export(name: str, *lines: str) -> str:
    root = scratch_dir()
    with open(os.path.join(root, f"{name}.tsv"), "w", newline="") as f:
        f.write("".join(f"{line}\n" for line in lines))
    return root


def test_each_line_is_split_once(spark):
    lines = ["1\tUpper\\\\n Clinic\\t\\N", "\\N\t\\N", "2\\t\t", "3\t\\\\N", "3\t\\\\N"]
    root = _export("sync_sites", *lines)
    rows = read_export(spark, f"{root}/sync_sites.tsv", SOURCE_SCHEMAS["sync_sites"])
    assert bag(rows.collect()) == bag([(1, "Upper\\n Clinic\t\\N"), (None, None), (2, ""), (3, "\\N"), (3, "\\N")])
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(value") == 1


@pytest.mark.parametrize("line", ["1", "1\ta\tb", "", "x\ta"])
def test_a_row_that_does_not_fit_stops_the_import(spark, line):
    root = _export("sync_sites", "1\ta", line)
    with pytest.raises(Exception, match="doesn't have 2 columns|CAST_INVALID_INPUT"):
        read_export(spark, f"{root}/sync_sites.tsv", SOURCE_SCHEMAS["sync_sites"]).collect()
