"""Tests for lossless round trips through landing files, delimited text and a JDBC database."""

import uuid
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.types import StructType

from meterflow.schema import RAW_COLUMNS, TABLE_SCHEMAS
from meterflow.sources import delimited
from meterflow.sources.database import DatabaseTable
from meterflow.sources.delimited import read_delimited, write_delimited
from tests.support.build import at, raw, reading, collect_sorted_rows

# Synthetic meter IDs that text formats and databases tend to corrupt or treat as equal.
METER_IDS = [
    "M",
    "m",
    "M ",
    " M",
    "",
    " ",
    '"',
    '""',
    'a"b',
    "a\\",
    '\\"',
    "\\N",
    "null",
    "#1",
    "đ🙂",
]
METER_IDS += ["a\tb", "a\nb", "a\rb", "a\r\nb", "\r", "\n", "﻿M", "a\x00b"]
TIMESTAMPS = [
    datetime(2026, 3, 8, 2, 30),
    datetime(2025, 11, 2, 1, 30, 0, 1),
    datetime(1999, 1, 1),
]
VALUES = [None, 0.1 + 0.2, -1e300, 12345678.91]


@pytest.fixture
def readings(spark):
    rows = (
        reading(ts, VALUES[n % 4], meter_id, created_at=[None, *TIMESTAMPS][n % 4])
        for n, meter_id in enumerate(METER_IDS)
        for ts in TIMESTAMPS
    )
    return raw(spark, *rows)


@pytest.fixture
def database(spark):
    """Create a table in an embedded in-memory Derby database, which opens no network port."""
    table = DatabaseTable(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", "readings"
    )
    table.create(TABLE_SCHEMAS["readings_raw"])
    return table


def test_delimited_round_trip_is_lossless(spark, readings, tmp_path):
    export_dir = str(tmp_path / "export")
    write_delimited(readings, export_dir)
    assert collect_sorted_rows(
        read_delimited(spark, export_dir)
    ) == collect_sorted_rows(readings)
    header = (
        next((tmp_path / "export").glob("*.csv")).read_text("utf-8").partition("\n")[0]
    )
    assert header.split("\t") == list(RAW_COLUMNS)


def test_export_splits_large_partition_into_multiple_files(
    spark, readings, tmp_path, monkeypatch
):
    monkeypatch.setattr(delimited, "ROWS_PER_FILE", len(METER_IDS))
    export_dir = tmp_path / "export"
    write_delimited(readings.coalesce(1), str(export_dir))
    assert len(list(export_dir.glob("*.csv"))) == len(TIMESTAMPS)
    assert collect_sorted_rows(
        read_delimited(spark, str(export_dir))
    ) == collect_sorted_rows(readings)


def test_export_fails_if_path_exists(readings, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_delimited(readings, str(tmp_path))


def test_append_if_absent_inserts_each_key_once_and_round_trips(readings, database):
    assert database.append_if_absent(readings.filter("id <= 10"), ["id"]) == 10
    revised_df = readings.withColumn("id", readings.id + 1000).fillna(9.0)
    assert (
        database.append_if_absent(revised_df.union(readings), ["id"])
        == readings.count() - 10
    )
    assert database.append_if_absent(revised_df, ["id"]) == 0
    assert collect_sorted_rows(database.read()) == collect_sorted_rows(readings)


def test_insert_deduplicates_rows_from_task_retries(spark, database):
    batch_df = raw(spark, reading("01", 1))
    assert database.insert(batch_df.union(batch_df)) == 1


def test_key_violation_rolls_back_entire_batch(spark, database):
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.insert(raw(spark, reading("02"), reading("01", 1), reading("01", 2)))
    assert database.read().count() == 0


def test_replace_range_is_atomic(spark, database):
    database.insert(raw(spark, reading("01", 1), reading("02", 2), reading("03", 3)))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.replace_range(
            raw(spark, reading("02", 8), reading("02", 9)), at("01"), at("03")
        )
    assert database.replace_range(raw(spark), at("03"), at("01")) == 0
    assert collect_sorted_rows(database.read(), "power_total") == [(1,), (2,), (3,)]
    database.replace_range(
        raw(spark, reading("02 12:00", 7), reading("03", 8)), at("02"), at("03")
    )
    assert collect_sorted_rows(database.read(), "power_total") == [(1,), (3,), (7,)]


@pytest.mark.parametrize(
    ("kind", "column"),
    [
        ("sqlserver", '"ts" DATETIME2(6)'),
        ("mysql", "`ts` DATETIME(6)"),
        ("postgresql", '"ts" TIMESTAMP(6)'),
    ],
)
def test_ddl_has_microsecond_precision_and_timestamp_index(spark, kind, column):
    table = DatabaseTable(
        spark, f"jdbc:{kind}://never.contacted", "readings", code_bytes=600
    )
    table_ddl, _, index_ddl = table.definition(
        StructType.fromDDL(TABLE_SCHEMAS["readings_raw"])
    )
    assert column in table_ddl and "VARCHAR(600)" in table_ddl
    assert index_ddl == f"CREATE INDEX readings_ts ON readings ({column.split()[0]})"


def test_rejects_batch_with_oversized_meter_id(spark, database):
    with pytest.raises(PySparkException, match="exceeds code_bytes=255"):
        database.insert(raw(spark, reading("01"), reading("01", meter="M" * 256)))
    assert database.read().count() == 0
