"""The store: one catalog database with the raw table, the 30-minute table and the load reports.

Writes are idempotent but not atomic across partitions; run one writer at a time.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from meterflow.defaults import NUM_SHARDS
from meterflow.functions.times import MICROSECOND, within
from meterflow.operators.days import pack_day_bitmaps, unpack_day_bitmaps
from meterflow.operators.merge import with_audit_columns
from meterflow.operators.sequence import with_day
from meterflow.schema import READING_COLUMNS, READING_DDL, READING_KEY, RESPONSE_DDL
from meterflow.sources.table import SHARDS_PROPERTY, Table

_CREATED_AT_DDL = "created_at TIMESTAMP_NTZ DEFAULT localtimestamp()"
_LAST_ID_PROPERTY = "meterflow.last_id"
_TRACKS_DAYS_PROPERTY = "meterflow.tracks_days"
# One property per day, since a metastore may limit the length of a value.
_TOUCHED_PROPERTY_PREFIX = "meterflow.touched."


class ReadingTable(Table):
    """A table of ``(meter_id, ts)`` rows, partitioned by the day of ``ts``."""

    def days(
        self, start: datetime = datetime.min, end: datetime = datetime.max
    ) -> list[date]:
        """Return the day partitions that overlap ``[start, end)``, using only catalog metadata."""
        stored_days = sorted(map(date.fromisoformat, self.partitions()))
        return [
            day
            for day in stored_days
            if start < end and start.date() <= day <= (end - MICROSECOND).date()
        ]

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows with ``ts`` in ``[start, end)``, pruning all other day partitions."""
        return self.read(self.days(start, end)).filter(within(start, end))

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return super()._clustered(with_day(rows))


@dataclass(frozen=True)
class AppendResult:
    """The result of one append: ``n_rows`` rows on ``days``, with ids in ``(after_id, last_id]``."""

    after_id: int
    last_id: int
    n_rows: int
    days: list[date]


class RawTable(ReadingTable):
    """The table of cleaned readings.

    Table properties track the maximum id and the modified days, so that an incremental load does
    not need a full table scan to determine the current state.
    """

    def last_id(self) -> int:
        """Return the maximum stored id, or 0 if there is none.

        The property is unset during a write, so a missing value means that the last write may have
        been interrupted and left partitions that are not registered in the catalog.
        """
        cached_id = self.get_property(_LAST_ID_PROPERTY)
        if cached_id is not None:
            return int(cached_id)
        self.recover()
        max_id = 0
        if self.partitions():
            max_id = self.read().agg(greatest(F.max("id"), lit(0))).first()[0]
        self.set_properties({_LAST_ID_PROPERTY: max_id, _TRACKS_DAYS_PROPERTY: None})
        return max_id

    def snapshot(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the existing readings to deduplicate against, including any from a partial write."""
        self.last_id()
        return self.read(days)

    def read_cells(self, cells: Collection[str]) -> DataFrame:
        """Like ``snapshot``, but read only the given cells."""
        self.last_id()
        return super().read_cells(cells)

    def touched_days(self) -> list[date] | None:
        """Return the days modified since ``forget_touched_days``, or ``None`` if unknown."""
        self.last_id()
        properties = self.properties()
        days = (
            key.removeprefix(_TOUCHED_PROPERTY_PREFIX)
            for key in properties
            if key.startswith(_TOUCHED_PROPERTY_PREFIX)
        )
        return (
            sorted(map(date.fromisoformat, days))
            if _TRACKS_DAYS_PROPERTY in properties
            else None
        )

    def forget_touched_days(self) -> None:
        touched_keys = (
            key for key in self.properties() if key.startswith(_TOUCHED_PROPERTY_PREFIX)
        )
        self.set_properties(dict.fromkeys(touched_keys) | {_TRACKS_DAYS_PROPERTY: True})

    def touch_all_days(self) -> None:
        """Force a full summary refresh. Call before deletes, which incremental refreshes miss."""
        self.set_properties({_TRACKS_DAYS_PROPERTY: None})

    def append_new(self, readings: DataFrame) -> AppendResult:
        """Append readings whose keys are distinct and new, adding ``id`` and ``created_at``."""
        after_id = self.last_id()
        write_stats = self.append(readings.selectExpr(*READING_COLUMNS))
        days = sorted(map(date.fromisoformat, write_stats.partitions))
        return AppendResult(after_id, write_stats.last_id, write_stats.n_rows, days)

    def read_appended(self, append_result: AppendResult) -> DataFrame:
        id_filter = col("id").between(append_result.after_id + 1, append_result.last_id)
        return self.read(append_result.days).filter(id_filter)

    def _insert(self, mode: str, rows: DataFrame) -> Row:
        last_id = self.last_id()
        max_id_metric = greatest(F.max("id"), lit(last_id)).alias("last_id")
        self.set_properties({_LAST_ID_PROPERTY: None})
        write_stats = super()._insert(
            mode, with_audit_columns(rows, last_id), max_id_metric
        )
        touched_properties = {
            f"{_TOUCHED_PROPERTY_PREFIX}{day}": True for day in write_stats.partitions
        }
        self.set_properties(
            {_LAST_ID_PROPERTY: write_stats.last_id} | touched_properties
        )
        return write_stats


@dataclass(frozen=True)
class RunTable(Table):
    """A table with one partition per job run."""

    partition: str = "run_id"
    partition_type: str = "STRING"

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Skip the rebalance, since each write targets a single partition."""
        return rows


class Store:
    """Open the store ``name``. Its database and each of its tables are created when first needed.

    ``location`` is the directory for a new database; by default the catalog chooses. New reading
    tables split each day into ``shards``; existing ones keep their original shard count.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        shards: int = NUM_SHARDS,
    ):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"A store name has only letters, digits and underscores: {name!r}"
            )
        self.spark = spark
        self.name = name
        self.shards = shards
        create_sql = f"CREATE DATABASE IF NOT EXISTS {name}"
        if location is None:
            spark.sql(create_sql)
        else:
            spark.sql(f"{create_sql} LOCATION :location", {"location": location})

    def table(
        self, name: str, columns: str, kind: type[Table] = Table, **layout
    ) -> Table:
        """Get or create a table in this store; ``layout`` holds the remaining ``Table`` fields."""
        table = kind(self.spark, f"{self.name}.{name}", columns, **layout)
        table.create()
        if "shards" in layout:
            return replace(table, shards=int(table.get_property(SHARDS_PROPERTY) or 1))
        return table

    def by_meter_day(
        self, name: str, columns: str, kind: type = ReadingTable
    ) -> ReadingTable:
        """Get or create a ``(meter_id, ts)`` table, partitioned by day and sharded by meter."""
        return self.table(name, columns, kind, sort_by=READING_KEY, shards=self.shards)

    @cached_property
    def raw(self) -> RawTable:
        columns = f"id BIGINT, {READING_DDL}, {_CREATED_AT_DDL}"
        return self.by_meter_day("readings_raw", columns, RawTable)

    @cached_property
    def grid(self) -> ReadingTable:
        """The 30-minute table."""
        columns = (
            f"{READING_DDL}, is_interpolated BOOLEAN DEFAULT false, {_CREATED_AT_DDL}"
        )
        return self.by_meter_day("readings_30min", columns)

    @cached_property
    def _months(self) -> Table:
        columns = "meter_id STRING, days BIGINT, latest_ts TIMESTAMP_NTZ"
        return self.table("reading_months", columns, partition="month")

    def populated_days(self) -> DataFrame:
        """Return the meter-days that have readings, from the monthly per-meter summary."""
        return unpack_day_bitmaps(self._current_months())

    def latest_times(self) -> DataFrame:
        """Return each meter's ``latest_ts``, from the monthly per-meter summary."""
        return (
            self._current_months()
            .groupBy("meter_id")
            .agg(F.max("latest_ts").alias("latest_ts"))
        )

    def _current_months(self) -> DataFrame:
        """Refresh and return the monthly summary, reading only the modified days if known."""
        summary_table = self._months
        touched_days = self.raw.touched_days()
        if touched_days is None:
            summary_table.replace(
                pack_day_bitmaps(self.raw.read(), summary_table.read([])),
                summary_table.partitions(),
            )
        elif touched_days:
            existing_df = summary_table.read(
                {day.replace(day=1) for day in touched_days}
            )
            summary_table.replace(
                pack_day_bitmaps(self.raw.read(touched_days), existing_df)
            )
        self.raw.forget_touched_days()
        return summary_table.read()

    @cached_property
    def pending(self) -> Table:
        """Staging table for the current load's new readings; empty between loads."""
        columns = f"{READING_DDL}, fetch_date DATE"
        return self.table("pending_readings", columns, RunTable)

    @cached_property
    def load_days(self) -> Table:
        """Counts for every meter-day that a load planned; all 0 if the day had no data.

        ``version`` identifies the landed files read; ``new_days`` lists the new readings' days.
        """
        columns = """meter_id STRING, day DATE, previous_day DATE, version BIGINT,
                     n_items BIGINT, n_clean BIGINT, n_rejected BIGINT, n_inserted BIGINT,
                     new_days ARRAY<DATE>"""
        return self.table("load_days", columns, RunTable)

    @cached_property
    def load_log(self) -> Table:
        """Audit log of every response loaded by the stream, with item counts by outcome."""
        columns = """payload_id BIGINT, meter_id STRING, n_items BIGINT, n_clean BIGINT,
                     n_inserted BIGINT, n_duplicate BIGINT, n_rejected BIGINT"""
        return self.table("load_log", columns, partition="fetch_date")

    @cached_property
    def safety_copy(self) -> Table:
        """Backup of the raw readings whose files are being rewritten; empty otherwise."""
        return self.table(
            "safety_copy", f"id BIGINT, {READING_DDL}, {_CREATED_AT_DDL}", RunTable
        )

    @cached_property
    def rejected(self) -> Table:
        """Readings rejected from the raw table; ``origin`` records each one's source as JSON."""
        columns = f"origin STRING, reason STRING, {READING_DDL}, {_CREATED_AT_DDL}"
        return self.table("rejected_readings", columns, RunTable)

    @cached_property
    def quarantine(self) -> Table:
        """Responses that yielded no items."""
        columns = f"{RESPONSE_DDL}, reason STRING, recovered BOOLEAN"
        return self.table("quarantined_responses", columns, partition="fetch_date")

    def recreate(self) -> None:
        """Drop and recreate the raw, 30-minute, load log, staging and backup tables."""
        for table in (
            self.pending,
            self.safety_copy,
            self.load_log,
            self.grid,
            self.raw,
        ):
            table.drop()
            table.create()
