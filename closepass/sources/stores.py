"""Parquet and Cassandra sink tables for the consumer, accessed through a Spark catalog."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from closepass.sources.dataset import table_path
from closepass.sources.tables import Table

_CASSANDRA_SCHEME = "cassandra://"
_CASSANDRA_CATALOG = "closepass_cassandra"

# Spark-to-CQL type mapping, for types whose names differ.
_CQL_TYPES = {"string": "text", "timestamp_ntz": "timestamp"}

# (column name, Spark type) pairs.
ColumnDefinitions = Sequence[tuple[str, str]]


@dataclass(frozen=True)
class ParquetStore:
    """A plain Parquet catalog table, created under ``folder`` if it does not exist."""

    is_keyed: ClassVar[bool] = False

    spark: SparkSession
    folder: str
    namespace: str
    table: str

    @property
    def name(self) -> str:
        return _quote_qualified_name(self.namespace, self.table)

    def create(self, columns: ColumnDefinitions) -> None:
        """Create the namespace and table if they do not exist."""
        namespace_location = _quote_literal(f"{self.folder}/{self.namespace}.db")
        table_location = _quote_literal(table_path(self.folder, self.table))
        schema = ", ".join(map(" ".join, columns))
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_qualified_name(self.namespace)} LOCATION {namespace_location}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING parquet LOCATION {table_location}"
        )
        self._files.open()

    def append(self, df: DataFrame, batch: str) -> None:
        """Append ``df`` unless ``batch`` has already been committed."""
        self._files.append(df, batch)

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    @cached_property
    def _files(self) -> Table:
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").first()[0]
        )
        if metadata.get("provider", "").lower() != "parquet" or {
            "partition_columns",
            "bucket_columns",
        } & set(metadata):
            raise ValueError(f"{self.name} is not an undivided Parquet table")
        return Table(self.spark, metadata["location"])


@dataclass(frozen=True)
class CassandraStore:
    """A Cassandra table with ``id`` as its primary key. Requires the Spark Cassandra Connector."""

    is_keyed: ClassVar[bool] = True

    spark: SparkSession
    hosts: str
    keyspace: str
    table: str
    replication_factor: int = 1

    @property
    def name(self) -> str:
        return _quote_qualified_name(_CASSANDRA_CATALOG, self.keyspace, self.table)

    def create(self, columns: ColumnDefinitions) -> None:
        """Register the cluster as a catalog, and create the keyspace and table if they do not exist."""
        catalog_key = f"spark.sql.catalog.{_CASSANDRA_CATALOG}"
        self.spark.conf.set(
            catalog_key, "com.datastax.spark.connector.datasource.CassandraCatalog"
        )
        self.spark.conf.set(
            f"{catalog_key}.spark.cassandra.connection.host", self.hosts
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_qualified_name(_CASSANDRA_CATALOG, self.keyspace)} "
            f"WITH DBPROPERTIES (class = 'SimpleStrategy', replication_factor = '{self.replication_factor}')"
        )
        cql_name = ".".join(
            '"' + part.replace('"', '""') + '"' for part in (self.keyspace, self.table)
        )
        columns_ddl = ", ".join(
            f"{column} {_CQL_TYPES.get(dtype, dtype)}"
            for column, dtype in columns
            if column != "id"
        )
        self._run_cql(
            f"CREATE TABLE IF NOT EXISTS {cql_name} (id uuid PRIMARY KEY, {columns_ddl})"
        )

    def append(self, df: DataFrame, batch: str) -> None:
        """Upsert ``df``. Cassandra has no batch commit, so a replay is idempotent only if it uses the same ids."""
        ntz_columns = [
            column for column, dtype in df.dtypes if dtype == "timestamp_ntz"
        ]
        utc_timestamps = {
            column: concat(col(column).cast("string"), lit("Z")).cast("timestamp")
            for column in ntz_columns
        }
        df.withColumns(utc_timestamps).writeTo(self.name).append()

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _run_cql(self, statement: str) -> None:
        """Execute CQL in the connector's session. Needed to create the table, as Spark SQL has no UUID type."""
        conf = self.spark.sparkContext._jsc.getConf().set(
            "spark.cassandra.connection.host", self.hosts
        )
        session = (
            self.spark._jvm.com.datastax.spark.connector.cql.CassandraConnector.apply(
                conf
            ).openSession()
        )
        try:
            session.execute(statement)
        finally:
            session.close()


Store = ParquetStore | CassandraStore


def default_address(folder: str, table: str) -> str:
    """Return ``namespace.table``, deriving the namespace from a hash of ``folder`` so each folder has its own."""
    return f"closepass_{hashlib.sha256(folder.encode()).hexdigest()[:12]}.{table}"


def open_store(spark: SparkSession, folder: str, address: str) -> Store:
    """Return the store for ``cassandra://host[,host]/keyspace.table``, or for ``namespace.table`` under ``folder``."""
    hosts, _, qualified_name = address.removeprefix(_CASSANDRA_SCHEME).rpartition("/")
    namespace, _, table = qualified_name.partition(".")
    if (
        not namespace
        or not table
        or bool(hosts) != address.startswith(_CASSANDRA_SCHEME)
    ):
        raise ValueError(
            f"Expected namespace.table or cassandra://host/keyspace.table, got {address!r}"
        )
    if hosts:
        return CassandraStore(spark, hosts, namespace, table)
    return ParquetStore(spark, folder, namespace, table)


def _quote_qualified_name(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
