"""Jobs that reload days missed by the scheduled load and quarantine empty responses."""

from pyspark.sql import DataFrame

from meterflow.analytics.source_audit import find_empty_responses
from meterflow.functions.times import is_in_days, day_of
from meterflow.operators.accounting import REQUESTED_DAY, with_load_counts
from meterflow.operators.clean import clean_items, drop_untimed
from meterflow.operators.merge import LOAD_ORDER, filter_valid_rows
from meterflow.operators.responses import select_responses
from meterflow.plans.append import (
    select_unstored_rows,
    new_run_id,
    record_rejected_rows,
)
from meterflow.plans.rebuild import rebuild_after_change
from meterflow.session import run_concurrently
from meterflow.sources.store import Store
from meterflow.workspace import Batch, distinct_values, materialize, scratch


def repair_days(
    store: Store, requests: DataFrame, responses: DataFrame, *, rebuild: bool = False
) -> DataFrame:
    """Reload the requested ``(meter_id, fetch_date)`` pairs and return load counts for each.

    Existing readings are skipped and invalid ones are recorded as rejected, so neither fails the
    batch. The 30-minute table is only updated if ``rebuild`` is set.
    """
    requested_days = requests.select(*REQUESTED_DAY).dropna().distinct()
    landed = responses.filter(
        is_in_days(distinct_values(requested_days, "fetch_date"), "fetch_date")
    )
    with scratch(store.spark) as workspace:
        items = workspace.keep_batch(
            clean_items(select_responses(landed, requested_days)), day_of()
        )
        valid_batch = Batch(filter_valid_rows(items.rows), items.days)
        new_rows = workspace.keep(select_unstored_rows(store, valid_batch, LOAD_ORDER))
        load_counts, _, _ = run_concurrently(
            store.spark,
            lambda: materialize(with_load_counts(requested_days, items.rows, new_rows)),
            lambda: store.raw.append_new(new_rows),
            lambda: record_rejected_rows(
                store, new_run_id(), drop_untimed(items.rows), LOAD_ORDER
            ),
        )
        if rebuild:
            rebuild_after_change(store, valid_batch.rows)
    return load_counts.selectExpr(
        *REQUESTED_DAY,
        "n_items",
        "n_inserted",
        "n_clean - n_rejected - n_inserted AS n_duplicate",
        "n_rejected",
    )


def quarantine_responses(store: Store, responses: DataFrame) -> None:
    """Write responses with no items to the quarantine table, with their bodies and reasons.

    Pass all responses for each requested day, as that day's quarantined rows are overwritten.
    """
    store.quarantine.replace(find_empty_responses(responses))
