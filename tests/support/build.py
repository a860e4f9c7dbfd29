"""Builders for small test inputs. All meters, customers and responses in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterflow.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def at(day_and_time: str) -> datetime:
    """Parse a day and time such as ``"03 00:30"`` into a timestamp in December 2025."""
    return datetime.fromisoformat(f"2025-12-{day_and_time}")


def december_date(day: int) -> date:
    """Return the date for ``day`` in December 2025."""
    return date(2025, 12, day)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``; missing columns are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def reading(
    ts: str | datetime | None, power=None, meter: str | None = "M", **columns
) -> dict:
    ts = at(ts) if isinstance(ts, str) else ts
    return {"meter_id": meter, "ts": ts, "power_total": power, **columns}


def raw(spark: SparkSession, *readings: dict) -> DataFrame:
    return table(
        spark, "readings_raw", ({"id": i, **row} for i, row in enumerate(readings, 1))
    )


def make_staged_df(spark: SparkSession, *readings: dict) -> DataFrame:
    rows = ({"arrival_id": i, **row} for i, row in enumerate(readings, 1))
    return table(spark, "staged_readings", rows)


def make_meters_df(spark: SparkSession, *meter_ids: str, **columns) -> DataFrame:
    rows = ({"meter_id": meter, "customer_code": "C", **columns} for meter in meter_ids)
    return table(spark, "meters", rows)


def make_payload_item(ts: str, power=None, **fields) -> dict:
    return {"ngaygio": at(ts).isoformat(), "aP_T": power, **fields}


def make_response(day: int, *items, meter: str = "M", **columns) -> dict:
    """Build a successful response for a day in December 2025; ``columns`` override the defaults."""
    return {
        "customer_code": "C",
        "meter_id": meter,
        "fetch_date": december_date(day),
        "fetched_at": at(f"{day:02} 23:00"),
        "attempt": 1,
        "http_status": 200,
        "body": json.dumps({"soLieu": {"items": items}}),
        **columns,
    }


def make_payloads_df(spark: SparkSession, *responses: dict) -> DataFrame:
    rows = ({"payload_id": i, **row} for i, row in enumerate(responses, 1))
    return table(spark, "payloads", rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    columns = columns or df.columns
    return [
        tuple(row) for row in df.select(*columns).coalesce(1).sort(*columns).collect()
    ]
