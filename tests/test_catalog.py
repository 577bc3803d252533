"""Publishing named tables while others read them."""

from __future__ import annotations

import threading

import pytest

from carecadence import jobs
from carecadence.sources.reader import SchemaMismatch
from carecadence.sources.schemas import SOURCE_SCHEMAS


@pytest.fixture(scope="module")
def databases(spark, sf_small):
    for name in ("test_clinic", "test_reports"):
        spark.sql(f"CREATE DATABASE {name}")
    for name in SOURCE_SCHEMAS:
        spark.catalog.createTable(f"test_clinic.{name}", path=f"{sf_small}/{name}.parquet", source="parquet")
    yield "test_clinic", "test_reports"
    for name in ("test_clinic", "test_reports"):
        spark.sql(f"DROP DATABASE {name} CASCADE")


def test_missing_column_stops_before_anything_is_published(spark, databases):
    source, _ = databases
    spark.sql("CREATE DATABASE test_empty")
    spark.sql(f"ALTER TABLE {source}.sync_logs RENAME TO {source}.kept")
    spark.sql(f"CREATE VIEW {source}.sync_logs AS SELECT log_id, site_name, created_at FROM {source}.kept")
    with pytest.raises(SchemaMismatch, match="status"):
        jobs.catalog_refresh(spark, source, "test_empty")
    assert spark.catalog.listTables("test_empty") == []
    spark.sql("DROP DATABASE test_empty")
