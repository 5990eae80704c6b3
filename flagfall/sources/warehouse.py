"""Write-once tables in the Spark catalog or a JDBC database.

In both, a table becomes visible only after all rows are written, so an interrupted load never exposes partial data.
"""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flagfall.runtime.folders import Folder
from flagfall.sources.dataset import Dataset

log = logging.getLogger(__name__)


class Warehouse(ABC):
    """Destination for the jobs' output tables."""

    @abstractmethod
    def has(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def create(self, name: str, df: DataFrame) -> None:
        """Create a table from ``df``. The table must not already exist."""

    def load_if_absent(self, name: str, build_df: Callable[[], DataFrame]) -> bool:
        """Build and load the table unless it exists. Return whether it was loaded."""
        if self.has(name):
            log.info("The table %s exists and is left alone", name)
            return False
        self.create(name, build_df())
        log.info("Loaded the table %s", name)
        return True


class CatalogWarehouse(Warehouse):
    """External Parquet tables in the session catalog, stored under ``path``.

    Without a metastore, catalog entries are lost on exit. Completed loads under ``path`` are re-registered on
    access, so to reload a table, drop it and clear its directory. ``prefix`` is prepended to every table name in
    the catalog, for example ``"taxi."`` to select a database.
    """

    def __init__(self, spark: SparkSession, path: str, prefix: str = ""):
        self.spark = spark
        # The catalog would resolve a relative path against its own directory, not where the files are written.
        self.path = Folder(spark, path).absolute_path()
        self.prefix = prefix

    def has(self, name: str) -> bool:
        return self._register(name)

    def read(self, name: str) -> DataFrame:
        self._register(name)
        return self.spark.table(self.prefix + name)

    def create(self, name: str, df: DataFrame) -> None:
        Dataset(self.spark, f"{self.path}/{name}").write(df)
        self._register(name)

    def _register(self, name: str) -> bool:
        """Register a completed load in the catalog if needed. Return whether the table is now registered."""
        if self.spark.catalog.tableExists(self.prefix + name):
            return True
        dataset = Dataset(self.spark, f"{self.path}/{name}")
        if not dataset.is_complete():
            return False
        (location,) = dataset.folders()
        self.spark.catalog.createTable(
            self.prefix + name,
            path=location,
            source="parquet",
            schema=dataset.read().schema,
        )
        return True


class JdbcWarehouse(Warehouse):
    """Tables in the current schema of a database that supports ``ALTER TABLE ... RENAME TO``.

    ``options`` are Spark JDBC options, such as ``user`` and ``password``. ``connections`` limits how many
    tasks access the database concurrently. Tables require the ``index`` column added by the jobs, which
    is used to partition reads and to detect duplicate inserts from task retries.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.options = dict(options or {})
        self.connections = connections

    def has(self, name: str) -> bool:
        with self._connection() as connection:
            tables = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            while tables.next():
                if tables.getString("TABLE_NAME").lower() == name.lower():
                    return True
        return False

    def read(self, name: str) -> DataFrame:
        with self._connection() as connection:
            (row_count,) = self._first_row(
                connection, f"SELECT COUNT(*) FROM {_validate_identifier(name)}"
            )
        return self.spark.read.jdbc(
            self.url,
            name,
            "index",
            0,
            row_count,
            self.connections,
            properties=self.options,
        )

    def create(self, name: str, df: DataFrame) -> None:
        name = _validate_identifier(name)
        staging_table = f"draft_{uuid.uuid4().hex[:16]}"
        df.write.option("numPartitions", self.connections).jdbc(
            self.url, staging_table, properties=self.options
        )
        with self._connection() as connection:
            index_col = "{0}index{0}".format(
                connection.getMetaData().getIdentifierQuoteString()
            )
            row_count, distinct_count = self._first_row(
                connection,
                f"SELECT COUNT(*), COUNT(DISTINCT {index_col}) FROM {staging_table}",
            )
            if row_count != distinct_count:
                raise RuntimeError(
                    f"A retried task repeated {row_count - distinct_count} rows in {staging_table}; load {name} again"
                )
            connection.createStatement().execute(
                f"ALTER TABLE {staging_table} RENAME TO {name}"
            )

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        """Open a connection through Spark's JDBC dialect, which can find drivers added with ``--jars``."""
        jvm = self.spark._jvm
        sql = jvm.org.apache.spark.sql
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "any", jvm.PythonUtils.toScalaMap(self.options)
        )
        with closing(
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        ) as connection:
            yield connection

    @staticmethod
    def _first_row(connection: Any, count_query: str) -> list[int]:
        result = connection.createStatement().executeQuery(count_query)
        result.next()
        return [
            result.getLong(i + 1) for i in range(result.getMetaData().getColumnCount())
        ]


def _validate_identifier(name: str) -> str:
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(f"A database table needs a plain name, not {name!r}")
    return name
