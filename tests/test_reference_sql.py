"""Every report with reference SQL returns exactly the reference's rows and columns.

The reference SQL (DuckDB) evaluates the rules directly, including the overdue history one
report date at a time, so these tests also check the rewrites the Spark plans use.
"""

from __future__ import annotations

import os

import pytest

from carecadence import jobs
from carecadence.plans import sql as reference
from tests.conftest import bag, duck

NAMES = reference.available()


def _compare(spark, folder, name):
    sdf = getattr(jobs, name)(spark, folder)
    got = bag(sdf.collect())
    res = duck(folder).execute(reference.statement(name))
    cols = [c[0] for c in res.description]
    want = bag(res.fetchall())
    assert sdf.columns == cols
    assert got == want


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_small(spark, sf_small, name):
    _compare(spark, sf_small, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd_rows(spark, odd_dir, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd-row tables")
    _compare(spark, odd_dir, name)
