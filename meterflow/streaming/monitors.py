"""Streaming monitors for the meter fleet and the source. Each monitor owns its tables in a store.

``watch`` returns the stream writer, ``update`` processes a micro-batch, and ``read`` returns the
result. Batch IDs are specific to a checkpoint, so monitors that use them reject other checkpoints.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, count_if, expr, lit, window
from pyspark.sql.streaming import DataStreamWriter

from meterflow.analytics.supply import find_phase_losses
from meterflow.defaults import MAX_ATTEMPTS, MAX_READING_GAP
from meterflow.functions.aggregates import first_row, last_row
from meterflow.functions.times import HOUR, day_of, half_hour_bit, time_bucket
from meterflow.operators.fleet import with_setting
from meterflow.operators.merge import filter_valid_rows
from meterflow.operators.responses import HTTP_OK, HTTP_THROTTLED
from meterflow.operators.runs import merge_periods
from meterflow.operators.sequence import filter_to_meter_days, with_day
from meterflow.schema import MEASURES, MEASURES_DDL, METER_DAY, READING_KEY
from meterflow.sources.store import Store
from meterflow.sources.table import Table
from meterflow.streaming.replay import stream_id
from meterflow.workspace import distinct_values, scratch

_KEY_DDL = "meter_id STRING, ts TIMESTAMP_NTZ"
_STREAM_ID_PROPERTY = "meterflow.stream_id"

BatchHandler = Callable[[DataFrame, int], None]


def _enforce_single_stream(table: Table, handler: BatchHandler) -> BatchHandler:
    """Restrict a table to the first stream that writes to it, as others would reuse batch IDs."""

    def guarded_handler(batch_df: DataFrame, batch_id: int) -> None:
        current_id = stream_id(table.spark)
        owner_id = table.get_property(_STREAM_ID_PROPERTY)
        if owner_id is None:
            table.set_properties({_STREAM_ID_PROPERTY: current_id})
        elif owner_id != current_id:
            raise ValueError(
                f"{table.name} belongs to the checkpoint of stream {owner_id}."
            )
        handler(batch_df, batch_id)

    return guarded_handler


def _skip_committed_partitions(
    df: DataFrame, stored_df: DataFrame, partition_col: str, batch_id: int
) -> DataFrame:
    """Filter out partitions that an interrupted attempt at this batch already committed."""
    committed = distinct_values(
        stored_df.filter(col("batch_id") == batch_id), partition_col
    )
    return df.filter(~col(partition_col).isin(committed))


class LatestState:
    """Track each meter's latest reading and row count. Late rows never replace a newer reading.

    The state is only one row per meter, so it is held in Spark's state store. Each batch writes
    only the changed states, which are compacted into one partition after ``fold_after`` batches.
    """

    def __init__(self, store: Store, fold_after: int = 50):
        schema = f"{_KEY_DDL}, arrival_id BIGINT, {MEASURES_DDL}, n_rows BIGINT"
        partitioning = {"partition": "batch_id", "partition_type": "BIGINT"}
        self._table = store.table("latest_readings", schema, **partitioning)
        self._fold_after = fold_after

    def watch(self, readings: DataFrame) -> DataStreamWriter:
        latest_sql = f"max(struct(ts, ~arrival_id AS earliness, arrival_id, {', '.join(MEASURES)}))"
        states = (
            filter_valid_rows(readings)
            .groupBy("meter_id")
            .agg(expr(f"{latest_sql} AS newest"), count("*").alias("n_rows"))
            .select("meter_id", "newest.*", "n_rows")
            .drop("earliness")
        )
        handler = _enforce_single_stream(self._table, self.update)
        return states.writeStream.outputMode("update").foreachBatch(handler)

    def update(self, updates: DataFrame, batch_id: int) -> None:
        partitions = self._table.partitions()
        # An earlier attempt at this batch may have compacted the other partitions into its own.
        to_compact = (
            partitions
            if len(partitions) >= self._fold_after
            else {str(batch_id)} & set(partitions)
        )
        if to_compact:
            updates = self._newest(
                self._table.read(to_compact).drop("batch_id").unionByName(updates)
            )
        self._table.replace(updates.withColumn("batch_id", lit(batch_id)), to_compact)

    def read(self) -> DataFrame:
        return self._newest(self._table.read().drop("batch_id"))

    @staticmethod
    def _newest(states: DataFrame) -> DataFrame:
        return states.groupBy("meter_id").agg(*last_row(states.columns[1:], "n_rows"))


class AreaWindows:
    """Aggregate readings, meters, outages and peak demand per area over sliding one-hour windows.

    For exact distinct meter counts, the windows each meter has appeared in are stored as one
    bitmask per day. Readings are not deduplicated across batches, so a resent one counts again.
    """

    def __init__(self, store: Store, meters: DataFrame):
        seen_schema = "meter_id STRING, windows BIGINT, batch_id BIGINT"
        windows_schema = """area_code STRING, window_start TIMESTAMP_NTZ, n_readings BIGINT,
                     n_meters BIGINT, n_off BIGINT, max_kw DOUBLE, batch_id BIGINT"""
        self._meters = meters
        self._seen = store.table("seen_windows", seen_schema)
        self._windows = store.table("area_windows", windows_schema)

    def watch(self, readings: DataFrame) -> DataStreamWriter:
        projected = readings.select(*READING_KEY, "voltage_ll_avg", "power_total")
        return projected.writeStream.foreachBatch(
            _enforce_single_stream(self._windows, self.update)
        )

    def update(self, readings: DataFrame, batch_id: int) -> None:
        batch_columns = {"batch_id": lit(batch_id)}
        windowed = (
            readings.withColumn(
                "window_start", window("ts", "1 hour", "30 minutes").start
            )
            .withColumn("day", day_of("window_start"))
            .withColumn("bit", half_hour_bit("window_start"))
        )
        batch_masks = windowed.groupBy(*METER_DAY).agg(bit_or("bit").alias("windows"))
        days = self._seen.append(batch_masks.withColumns(batch_columns)).partitions
        previous_masks = (
            self._seen.read(days)
            .filter(col("batch_id") < batch_id)
            .groupBy(*METER_DAY)
            .agg(bit_or("windows").alias("windows"))
        )
        increments = (
            windowed.groupBy(*METER_DAY, "window_start", "bit")
            .agg(
                count("*").alias("n_readings"),
                count_if(col("voltage_ll_avg") == 0).alias("n_off"),
                F.max("power_total").alias("max_kw"),
            )
            .join(previous_masks, list(METER_DAY), "left")
            .withColumn("n_meters", expr("bigint((coalesce(windows, 0) & bit) = 0)"))
            .transform(with_setting, self._meters, "area_code")
        )
        stored = self._windows.read(days)
        totals = (
            F.sum(name).alias(name) for name in ("n_readings", "n_meters", "n_off")
        )
        self._windows.replace(
            stored.unionByName(
                _skip_committed_partitions(increments, stored, "day", batch_id), True
            )
            .groupBy("area_code", "window_start", "day")
            .agg(*totals, F.max("max_kw").alias("max_kw"))
            .withColumns(batch_columns)
        )

    def read(self) -> DataFrame:
        return self._windows.read().select(
            "area_code", "window_start", "n_readings", "n_meters", "n_off", "max_kw"
        )


class ReportingSessions:
    """Track each meter's sessions of continuous reporting. A late reading may merge two sessions.

    Sessions are stored split at midnight and merged on read, so a batch recomputes only the
    meter-days it has readings for. Updates are idempotent.
    """

    def __init__(self, store: Store, max_gap: timedelta = MAX_READING_GAP):
        schema = "meter_id STRING, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ, n_readings BIGINT"
        self._max_silence = max_gap
        self._seen = store.by_meter_day("reported_times", _KEY_DDL)
        self._sessions = store.table("daily_sessions", schema, shards=store.shards)

    def watch(self, readings: DataFrame) -> DataStreamWriter:
        return (
            readings.select(*READING_KEY).dropna().writeStream.foreachBatch(self.update)
        )

    def update(self, reading_keys: DataFrame, batch_id: int) -> None:
        stored_keys = self._seen.read_cells(
            self._seen.append(reading_keys.distinct()).cells
        )
        with scratch(self._seen.spark) as scratch_space:
            affected_days = scratch_space.keep(
                with_day(reading_keys).select(*METER_DAY).distinct()
            )
            point_intervals = (
                filter_to_meter_days(stored_keys, affected_days)
                .distinct()
                .selectExpr(
                    *METER_DAY, "ts AS start_ts", "ts AS end_ts", "1 AS n_readings"
                )
            )
            sessions = merge_periods(point_intervals, self._max_silence, *METER_DAY)
            cells = self._sessions.cells_of(affected_days)
            unchanged = self._sessions.read_cells(cells).join(
                affected_days, list(METER_DAY), "left_anti"
            )
            self._sessions.replace_cells(unchanged.unionByName(sessions), cells)

    def read(self) -> DataFrame:
        return merge_periods(self._sessions.read(), self._max_silence, "meter_id")


class FetchHealth:
    """Count fetch attempts per clock hour by outcome. Duplicate responses are counted once."""

    _COUNTS = {
        "n_attempts": "true",
        "n_ok": f"http_status = {HTTP_OK}",
        "n_throttled": f"http_status = {HTTP_THROTTLED}",
        "n_no_answer": "http_status IS NULL",
        "n_error": f"http_status NOT IN ({HTTP_OK}, {HTTP_THROTTLED})",
        "n_given_up": f"attempt = {MAX_ATTEMPTS} AND NOT (http_status <=> {HTTP_OK})",
    }

    def __init__(self, store: Store):
        attempt_ddl = "payload_id BIGINT, attempt INT, http_status INT"
        counts_ddl = ", ".join(f"{name} BIGINT" for name in self._COUNTS)
        self._attempts = store.table(
            "fetch_attempts", f"{attempt_ddl}, hour_start TIMESTAMP_NTZ"
        )
        self._hours = store.table(
            "fetch_health", f"hour_start TIMESTAMP_NTZ, {counts_ddl}"
        )

    def watch(self, responses: DataFrame) -> DataStreamWriter:
        fetched = responses.drop("body").filter("fetched_at IS NOT NULL")
        return fetched.writeStream.foreachBatch(self.update)

    def update(self, responses: DataFrame, batch_id: int) -> None:
        attempts = responses.select(
            "payload_id",
            "attempt",
            "http_status",
            time_bucket("fetched_at", HOUR).alias("hour_start"),
            day_of("fetched_at").alias("day"),
        )
        days = self._attempts.append(attempts).partitions
        counts = [
            expr(f"count_if({predicate}) AS {name}")
            for name, predicate in self._COUNTS.items()
        ]
        self._hours.replace(
            self._attempts.read(days)
            .distinct()
            .groupBy("hour_start", "day")
            .agg(*counts)
        )

    def read(self) -> DataFrame:
        return self._hours.read().drop("day")


class PhaseLossAlerts:
    """Record one alert per meter, day and lost phase, using the first reading with the loss."""

    _KEY = [*METER_DAY, "phase"]

    def __init__(self, store: Store):
        schema = (
            "meter_id STRING, phase STRING, id BIGINT, ts TIMESTAMP_NTZ, voltage DOUBLE"
        )
        self._alerts = store.table("phase_loss_alerts", schema)

    def watch(self, readings: DataFrame) -> DataStreamWriter:
        self._alerts.recover()
        return find_phase_losses(readings).writeStream.foreachBatch(self.update)

    def update(self, losses: DataFrame, batch_id: int) -> None:
        first_losses = losses.groupBy(*self._KEY).agg(
            *first_row(["id", "ts", "voltage"], "id")
        )
        with scratch(self._alerts.spark) as scratch_space:
            first_losses, days = scratch_space.keep_batch(first_losses, "day")
            self._alerts.append(
                first_losses.join(self._alerts.read(days), self._KEY, "left_anti")
            )

    def read(self) -> DataFrame:
        return self._alerts.read().select(*self._KEY, "id", "ts", "voltage")
