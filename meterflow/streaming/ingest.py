"""Streaming ingestion of landed responses into the store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from meterflow.functions.times import day_of
from meterflow.operators.accounting import with_load_counts
from meterflow.operators.clean import clean_items, drop_untimed
from meterflow.operators.merge import ARRIVAL_ORDER, first_per_key, filter_valid_rows
from meterflow.plans.append import append_batch, record_rejected_rows
from meterflow.plans.rebuild import rebuild_after_change
from meterflow.schema import READING_KEY
from meterflow.sources.store import Store
from meterflow.streaming.replay import stream_id
from meterflow.workspace import Batch, scratch

_BATCH_AFTER_ID_PROPERTY = "meterflow.batch_after_id"


def _record_batch_audit(
    store: Store,
    run_id: str,
    responses: Batch,
    items_df: DataFrame,
    inserted_df: DataFrame,
) -> None:
    """Record rejected readings and load counts for the responses that are not yet logged."""
    logged_ids_df = store.load_log.read(responses.days).select("payload_id")
    if run_id not in store.rejected.partitions():
        unlogged_df = drop_untimed(items_df).join(
            logged_ids_df, "payload_id", "left_anti"
        )
        record_rejected_rows(store, run_id, unlogged_df, ARRIVAL_ORDER)
    deduplicated_df = first_per_key(filter_valid_rows(items_df), ARRIVAL_ORDER)
    counts_df = with_load_counts(
        responses.rows.join(logged_ids_df, "payload_id", "left_anti"),
        items_df,
        deduplicated_df.join(inserted_df, list(READING_KEY), "left_semi"),
        by=["payload_id"],
    )
    store.load_log.append(
        counts_df.selectExpr("*", "n_clean - n_rejected - n_inserted n_duplicate")
    )


def ingest_stream(
    responses: DataFrame, store: Store, *, resample: bool = False
) -> DataStreamWriter:
    """Append each micro-batch's new readings and, with ``resample``, rebuild the affected days.

    Readings are deduplicated by key, keeping the first to arrive. Those with a NaN or an infinity
    are written to ``store.rejected``, and every response is counted once in ``store.load_log``.

    If a batch is retried after failing between writes, its readings no longer appear new. The last
    id from before the first attempt is therefore persisted until all writes have completed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        saved_after_id = store.load_log.get_property(_BATCH_AFTER_ID_PROPERTY)
        if saved_after_id:
            store.load_log.recover()
        after_id = int(saved_after_id or store.raw.last_id())
        store.load_log.set_properties({_BATCH_AFTER_ID_PROPERTY: after_id})
        with scratch(store.spark) as workspace:
            items_df, days = workspace.keep_batch(clean_items(batch_df), day_of())
            last_id = append_batch(
                store, Batch(filter_valid_rows(items_df), days), ARRIVAL_ORDER
            ).last_id
            inserted_df = store.raw.read(days).filter(col("id") > after_id)
            if resample and last_id > after_id:
                rebuild_after_change(store, inserted_df)
            response_metadata_df = batch_df.select(
                "payload_id", "meter_id", "fetch_date"
            ).distinct()
            run_id = f"stream-{stream_id(store.spark)}-{batch_id}"
            _record_batch_audit(
                store,
                run_id,
                workspace.keep_batch(response_metadata_df, "fetch_date"),
                items_df,
                inserted_df,
            )
        store.load_log.set_properties({_BATCH_AFTER_ID_PROPERTY: None})

    return responses.writeStream.foreachBatch(process_batch)
