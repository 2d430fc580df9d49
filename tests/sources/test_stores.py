from unittest.mock import Mock

import pytest

from closepass.schemas import RECORD_SCHEMA, RECORD_FIELDS, RECORD_TYPES
from closepass.sources.stores import default_address, open_store
from tests.builders import record

SCHEMA = f"id string, {RECORD_SCHEMA}"
COLUMNS = [("id", "string"), *RECORD_TYPES.items()]


def test_create_table_is_idempotent(spark, tmp_path):
    store = open_store(spark, str(tmp_path / "it's here"), "twice.approaches")
    store.create(COLUMNS)
    spark.createDataFrame([("one", *record().values())], SCHEMA).write.insertInto(
        store.name
    )
    store.create(COLUMNS)
    assert store.read().columns == ["id", *RECORD_FIELDS]
    assert spark.table("twice.approaches").count() == 1


def test_default_address_is_deterministic_and_unique_per_directory():
    assert (
        default_address("/one", "passes")
        == default_address("/one", "passes")
        != default_address("/two", "passes")
    )


def test_cassandra_store_creates_keyspace_and_table_with_id_primary_key():
    mock_spark = Mock()
    open_store(mock_spark, "/unused", "cassandra://one,two/sky.passes").create(COLUMNS)
    connector = (
        mock_spark._jvm.com.datastax.spark.connector.cql.CassandraConnector.apply()
    )
    (keyspace_ddl,), (table_ddl,) = (
        mock_spark.sql.call_args.args,
        connector.openSession().execute.call_args.args,
    )
    assert keyspace_ddl.startswith(
        "CREATE NAMESPACE IF NOT EXISTS `closepass_cassandra`.`sky` "
    )
    assert table_ddl.startswith(
        'CREATE TABLE IF NOT EXISTS "sky"."passes" (id uuid PRIMARY KEY, date text,'
    )
    assert table_ddl.endswith("miss_distance float)")
    assert mock_spark.conf.set.call_args.args[1] == "one,two"


@pytest.mark.parametrize(
    "address", ["approaches", "cassandra://sky.passes", "host/sky.passes"]
)
def test_rejects_incomplete_address(spark, address):
    with pytest.raises(ValueError, match="Expected namespace"):
        open_store(spark, "/unused", address)
