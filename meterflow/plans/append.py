"""Jobs that append or correct readings in the raw table outside the scheduled load."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from meterflow.defaults import DEFAULT_MULTIPLIER
from meterflow.functions.times import day_of
from meterflow.operators.clean import clean_items, drop_untimed, round_columns
from meterflow.operators.merge import (
    LOAD_ORDER,
    anti_join_existing,
    compute_upsert_changes,
    label_outcomes,
    select_new_readings,
    rejected,
    filter_valid_rows,
)
from meterflow.operators.sequence import with_day
from meterflow.operators.sieve import bloom_filter_days, bloom_exclude_days
from meterflow.plans.rebuild import rebuild_after_change
from meterflow.schema import READING_COLUMNS, READING_KEY, REGISTERS
from meterflow.session import run_concurrently
from meterflow.sources.landing import read_landing
from meterflow.sources.store import AppendResult, Store
from meterflow.workspace import Batch, distinct_values, materialize, scratch

log = logging.getLogger(__name__)


def new_run_id() -> str:
    """Generate a time-sortable ID for a job run, under which its reports are stored."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def record_rejected_rows(
    store: Store, run_id: str, df: DataFrame, lineage_cols: Sequence[str]
) -> int:
    """Record the rows that are invalid for the raw table, and return their count."""
    origin_expr = f"to_json(struct({', '.join(lineage_cols)})) AS origin"
    report = rejected(df).selectExpr(origin_expr, "reason", *READING_COLUMNS)
    n_rejected = store.rejected.append(report.withColumn("run_id", lit(run_id))).n_rows
    if n_rejected:
        log.warning(
            "Run %s rejected %d readings; see %s",
            run_id,
            n_rejected,
            store.rejected.name,
        )
    return n_rejected


def select_unstored_rows(
    store: Store, batch: Batch, order_by: Sequence[str]
) -> DataFrame:
    """Return the batch's first row for each key not yet stored. Only the batch's days are read."""
    existing = bloom_filter_days(
        store.raw.snapshot(batch.days), batch.rows.select(*READING_KEY)
    )
    return select_new_readings(batch.rows, existing, order_by)


def append_batch(store: Store, batch: Batch, order_by: Sequence[str]) -> AppendResult:
    """Append the rows returned by ``select_unstored_rows``. An empty batch writes nothing."""
    if not batch.days:
        last_id = store.raw.last_id()
        return AppendResult(last_id, last_id, 0, [])
    return store.raw.append_new(select_unstored_rows(store, batch, order_by))


def _build_valid_batch(readings: DataFrame) -> Batch:
    return Batch(filter_valid_rows(readings), distinct_values(readings, day_of()))


def append_if_absent(
    store: Store, readings: DataFrame, order_by: Sequence[str]
) -> AppendResult:
    """Append the typed readings with new keys, keeping the first row per key by ``order_by``.

    Invalid rows are skipped. Use ``append_tolerant`` to also report them.
    """
    return append_batch(store, _build_valid_batch(readings), order_by)


def append_tolerant(
    store: Store, readings: DataFrame, arrival_cols: Sequence[str]
) -> DataFrame:
    """Like ``append_if_absent``, but record rejected rows and return each row with its ``outcome``.

    ``arrival_cols`` must uniquely identify a row, and they define the deduplication order.
    """
    inserted = materialize(
        select_unstored_rows(store, _build_valid_batch(readings), arrival_cols)
    )
    run_concurrently(
        store.spark,
        lambda: store.raw.append_new(inserted),
        lambda: record_rejected_rows(store, new_run_id(), readings, arrival_cols),
    )
    return label_outcomes(readings, inserted, arrival_cols)


@dataclass(frozen=True)
class IngestResult:
    """Summary of an ``ingest_landing`` run. Rejected readings are stored under ``run_id``."""

    run_id: str
    n_offered: int
    n_rejected: int
    appended: AppendResult


def ingest_landing(store: Store, landing_dir: str) -> IngestResult:
    """Clean the landed responses of all meters and days, and append the readings not yet stored."""
    run_id = new_run_id()
    with scratch(store.spark) as workspace:
        items, days = workspace.keep_batch(
            clean_items(read_landing(store.spark, landing_dir)), day_of()
        )
        readings = drop_untimed(items)
        n_input, n_rejected, appended = run_concurrently(
            store.spark,
            readings.count,
            lambda: (
                record_rejected_rows(store, run_id, readings, LOAD_ORDER) if days else 0
            ),
            lambda: append_batch(
                store, Batch(filter_valid_rows(readings), days), LOAD_ORDER
            ),
        )
    log.info("Run %s inserted %d of %d readings", run_id, appended.n_rows, n_input)
    return IngestResult(run_id, n_input, n_rejected, appended)


def migrate_history(
    store: Store, history: DataFrame, multiplier: int = DEFAULT_MULTIPLIER
) -> AppendResult:
    """Deduplicate a history table, divide its registers by ``multiplier``, then round and append it."""
    new_rows = select_unstored_rows(
        store, Batch(history, distinct_values(history, day_of())), ["id"]
    )
    unscaled = new_rows.withColumns(
        {name: col(name) / multiplier for name in REGISTERS}
    )
    return store.raw.append_new(round_columns(unscaled))


def upsert_corrections(
    store: Store, corrections: DataFrame, arrival_col: str, *, rebuild: bool = False
) -> DataFrame:
    """Upsert corrected readings, keeping the row with the highest ``arrival_col`` per key.

    Only cells that contain a change are rewritten. Returns the affected keys, with an ``action``
    of 'inserted' or 'updated'. If ``rebuild`` is set, the 30-minute table is also updated.
    """
    existing = store.raw.read_cells(store.raw.cells_of(with_day(corrections)))
    candidates = bloom_filter_days(existing, corrections.select(*READING_KEY))
    changes = materialize(
        with_day(compute_upsert_changes(corrections, candidates, arrival_col))
    )
    cells = store.raw.cells_of(changes)
    cell_rows = store.raw.read_cells(cells)
    unchanged = anti_join_existing(bloom_filter_days(cell_rows, changes), changes)
    store.raw.replace_cells(
        unchanged.unionByName(changes), cells, bloom_exclude_days(cell_rows, changes)
    )
    if rebuild:
        # Rebuild all corrected days: a retry after a failure between the writes finds no changes.
        rebuild_after_change(store, filter_valid_rows(corrections))
    return changes.selectExpr(
        *READING_KEY, "if(id IS NULL, 'inserted', 'updated') AS action"
    )
