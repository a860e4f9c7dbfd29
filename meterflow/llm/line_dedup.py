"""Incremental line-level deduplication across documents.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys are compared by a
128-bit hash. Joins are salted to handle skew from heavily duplicated rows.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from meterflow.functions.vectors import bind_once
from meterflow.llm.columns import (
    WHITE_SPACE,
    pack_row,
    row_key,
    text_or_empty,
    unpack_row,
)
from meterflow.llm.line_runs import LINE_HASH_COLUMNS, LineRunStore
from meterflow.operators.hot_keys import salted_join
from meterflow.workspace import materialize, scratch

MIN_KEY_LENGTH = 10


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only.

    ``lower`` is much cheaper than ``translate``, but the two are only equivalent on ASCII text.
    """
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    trimmed = btrim("line", lit(WHITE_SPACE))
    lines = docs.select(
        row_key().alias("doc"), posexplode(_split_lines()).alias("at", "line")
    )
    keyed_lines = lines.filter(length(trimmed) >= min_length).withColumn(
        "key", _ascii_lower(trimmed)
    )
    hash_cols = [xxhash64(lit(name), "key").alias(name) for name in LINE_HASH_COLUMNS]
    return keyed_lines.select("doc.doc_id", "doc.text_hash", "at", *hash_cols)


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    packed = docs.select(pack_row(), row_key().dropFields("no_id").alias("doc"))
    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    text = coalesce("row.text", lit(""))

    def rebuild_text(lines: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), size(lines) - 1), dropped_positions
        )
        return struct(
            concat_ws("\n", transform(kept_positions, lambda pos: lines[pos])).alias(
                "text"
            ),
            size(lines).cast("long").alias("n_lines"),
            size(dropped_positions).cast("long").alias("n_dropped"),
        )

    result = bind_once(split(text, "\n"), rebuild_text).alias("result")
    joined = salted_join(packed, duplicates, ["doc"], "left", strategy="shuffle_hash")
    deduplicated = joined.select("row", result).select("row", "result.*")
    return unpack_row(deduplicated, "text", "n_lines", "n_dropped")


def _record_and_find_duplicate_lines(
    docs: DataFrame, store: LineRunStore, batch_id: int, min_length: int
) -> DataFrame:
    """Add a batch's line hashes to ``store`` and return the duplicate line positions per document."""
    store.compact()
    with scratch(docs.sparkSession) as workspace:
        lines = workspace.keep(_hash_lines(docs, min_length))
        owners = store.add(
            batch_id,
            lines.groupBy(*LINE_HASH_COLUMNS).agg(F.min("doc_id").alias("doc_id")),
        )
        # Including the id in the join key avoids skew from lines that many documents share.
        # Wrapping it in a struct makes the comparison null-safe.
        doc_id_struct = struct("doc_id").alias("holder")
        duplicate_lines = salted_join(
            lines.select(*LINE_HASH_COLUMNS, doc_id_struct, "text_hash", "at"),
            owners.select(*LINE_HASH_COLUMNS, doc_id_struct),
            [*LINE_HASH_COLUMNS, "holder"],
            "left_anti",
        )
        per_doc = duplicate_lines.groupBy(
            struct("holder.doc_id", "text_hash").alias("doc")
        )
        return materialize(per_doc.agg(collect_set("at").alias("dropped")))


def dedup_batch(
    docs: DataFrame,
    store: LineRunStore,
    batch_id: int,
    min_length: int = MIN_KEY_LENGTH,
) -> DataFrame:
    """Drop lines that also occur in an earlier batch, or in a smaller ``doc_id`` of this batch.

    Batch ids start at 0 and replaying a batch is idempotent, so this is safe in ``foreachBatch``.
    The stored runs are bucketed, so they are merge-joined with the batch without being shuffled.
    The output has the same format as that of ``dedup_lines``.
    """
    return _remove_lines(
        docs, _record_and_find_duplicate_lines(docs, store, batch_id, min_length)
    )


def _build_id_range_filters(docs: DataFrame, n_ranges: int) -> list[Column]:
    """Build filters for about ``n_ranges`` equal-sized ascending id ranges, with nulls in the last."""
    doc_id = col("doc_id")
    quantiles = [i / n_ranges for i in range(n_ranges)]
    boundaries = docs.agg(percentile_approx(doc_id, quantiles)).first()[0] or []
    filters, lower_bound_filter = [], lit(True)
    for boundary in sorted(set(boundaries))[1:]:
        filters.append(lower_bound_filter & (doc_id < boundary))
        lower_bound_filter = doc_id >= boundary
    return [*filters, lower_bound_filter | doc_id.isNull()]


def dedup_lines(
    docs: DataFrame, batches: int = 4, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Deduplicate lines across documents, keeping each only in the smallest ``doc_id`` that has it.

    Only keys of at least ``min_length`` code points are deduplicated, and repeats within the
    document that owns a key are kept. The corpus is processed in ``batches`` id ranges against a
    temporary run store; the number of batches does not affect the result.

    Every input row is returned with its deduplicated ``text``, the original line count ``n_lines``
    and ``n_dropped``. A null or empty text counts as one empty line. Rows that share an id count as
    one document, and null ids sort last.
    """
    with scratch(docs.sparkSession) as workspace:
        store = LineRunStore(docs.sparkSession, workspace.new_path())
        batch_duplicates = [
            _record_and_find_duplicate_lines(
                docs.filter(id_filter), store, batch_id, min_length
            )
            for batch_id, id_filter in enumerate(_build_id_range_filters(docs, batches))
        ]
    return _remove_lines(docs, reduce(DataFrame.union, batch_duplicates))
