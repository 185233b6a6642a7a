"""Tests for evenly partitioned JDBC reads and for mirroring the database to files."""

import uuid
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from heliofeed.warehouse.database import JDBC_CONF_PREFIX, Database, DatabaseTable
from tests import rows
from tests.test_tables import A, B, C, files


@pytest.fixture
def source(spark, settings) -> DatabaseTable:
    jdbc_options = {
        "url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
        "connections": "4",
    }
    settings({JDBC_CONF_PREFIX + key: value for key, value in jdbc_options.items()})
    return DatabaseTable(spark, Database.from_session(spark))


def fill(source: DatabaseTable, ids_by_date: dict) -> None:
    stored_rows = (
        rows.make_stored_row(n, process_date, note=None, link="")
        for process_date, ids in ids_by_date.items()
        for n in ids
    )
    source.restore(rows.make_stored_df(source.spark, *stored_rows))


def shares(df) -> list[int]:
    return rows.values(df.groupBy(F.spark_partition_id()).count(), "count")


def test_read_partitions_are_balanced_despite_id_gaps(source):
    assert source.read().collect() == source.read_batches([]).collect() == []
    fill(source, {A: range(-20, 40), B: range(10**15, 10**15 + 39), C: [2**62]})
    assert shares(source.read()) == [25] * 4
    assert shares(source.read_batches([B, C])) == [10] * 4
    assert shares(source.read_batches([C])) == [1]


def test_configured_driver_class_is_loaded(spark, source):
    with pytest.raises(Py4JJavaError, match="no.such.Driver"):
        DatabaseTable(
            spark, replace(Database.from_session(spark), driver="no.such.Driver")
        )
