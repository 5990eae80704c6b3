"""Tests for loading warehouse tables. The JDBC database is a mock that records calls and uses dummy credentials."""

import os
from contextlib import nullcontext
from unittest.mock import MagicMock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import Catalog, DataFrameWriter

from flagfall.runtime.folders import Folder
from flagfall.sources.warehouse import CatalogWarehouse, JdbcWarehouse
from tests.stops import stop_at


def test_catalog_load_skips_existing_table(spark, tmp_path):
    warehouse = CatalogWarehouse(spark, str(tmp_path))
    assert warehouse.load_if_absent("loaded_once", lambda: spark.range(3))
    assert not warehouse.load_if_absent(
        "loaded_once", lambda: pytest.fail("the rows must not be computed")
    )
    assert spark.sql("SELECT count(*) FROM loaded_once").first()[0] == 3


def test_catalog_warehouse_supports_relative_path(spark, tmp_path):
    warehouse = CatalogWarehouse(spark, os.path.relpath(tmp_path / "with space"))
    warehouse.load_if_absent("loaded_nearby", lambda: spark.range(3))
    assert warehouse.read("loaded_nearby").count() == 3


def test_interrupted_load_does_not_create_table(spark, tmp_path):
    warehouse = CatalogWarehouse(spark, str(tmp_path))
    with stop_at(Folder, "write_text"):
        warehouse.load_if_absent("loaded_again", lambda: spark.range(10))
    assert not warehouse.has("loaded_again")
    warehouse.load_if_absent("loaded_again", lambda: spark.range(3))
    assert warehouse.read("loaded_again").count() == 3


def test_completed_load_missing_from_catalog_is_registered_without_reloading(
    spark, tmp_path
):
    with stop_at(Catalog, "createTable"):
        CatalogWarehouse(spark, str(tmp_path)).load_if_absent(
            "loaded_before", lambda: spark.range(3)
        )
    warehouse = CatalogWarehouse(spark, str(tmp_path))
    assert not warehouse.load_if_absent(
        "loaded_before", lambda: pytest.fail("a finished table must not be loaded")
    )
    assert spark.sql("SELECT * FROM loaded_before").count() == 3
    assert len(list((tmp_path / "loaded_before").iterdir())) == 1


@pytest.fixture
def database(monkeypatch):
    """Mock a JDBC connection with one table, EXISTING. The staging table's row and index counts are both 3."""
    connection = MagicMock()
    metadata = connection.getMetaData()
    statement = connection.createStatement()
    metadata.getTables().next.side_effect = [True, False]
    metadata.getTables().getString.return_value = "EXISTING"
    metadata.getIdentifierQuoteString.return_value = '"'
    statement.executeQuery().getMetaData().getColumnCount.return_value = 2
    statement.executeQuery().getLong.side_effect = [3, 3]
    monkeypatch.setattr(
        JdbcWarehouse, "_connection", lambda self: nullcontext(connection)
    )
    monkeypatch.setattr(DataFrameWriter, "jdbc", connection.spark_writes)
    return connection


def load(spark, table_name):
    warehouse = JdbcWarehouse(
        spark, "jdbc:example://database.invalid/taxi", {"user": "nobody"}
    )
    return warehouse.load_if_absent(table_name, lambda: spark.range(3).toDF("index"))


def test_jdbc_load_writes_staging_table_then_renames_it(spark, database):
    assert load(spark, "trips")
    _, staging_table = database.spark_writes.call_args.args
    database.createStatement().execute.assert_called_once_with(
        f"ALTER TABLE {staging_table} RENAME TO trips"
    )


def test_jdbc_load_skips_existing_table(spark, database):
    assert not load(spark, "existing")
    database.spark_writes.assert_not_called()


def test_staging_table_with_duplicate_rows_is_not_renamed(spark, database):
    database.createStatement().executeQuery().getLong.side_effect = [5, 3]
    with pytest.raises(RuntimeError, match="repeated 2 rows"):
        load(spark, "trips")
    database.createStatement().execute.assert_not_called()


def test_jdbc_load_rejects_invalid_table_name(spark, database):
    with pytest.raises(ValueError, match="plain name"):
        load(spark, "two words")
    database.spark_writes.assert_not_called()


def test_jdbc_load_raises_when_driver_is_missing(spark):
    with pytest.raises(Py4JJavaError, match="SQLException: No suitable"):
        load(spark, "trips")
