"""Salted joins that stay parallel when the join key is heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

ROWS_PER_PART = 500_000
HOT_KEYS = 4096


def salt_bucket_count(size: str) -> Column:
    """Return the number of salt buckets for a key, given the name of its row count column."""
    return ceil(col(size) / ROWS_PER_PART)


def hot_key_salt_counts(counts: DataFrame, key: Column, size: str) -> DataFrame:
    """Return a broadcast ``(_hot, _parts)`` table of the most frequent values of a 64-bit ``key``.

    It has at most ``HOT_KEYS`` rows, so no key cut by that limit holds more than
    ``1 / HOT_KEYS`` of the data.
    """
    salt_counts = counts.select(
        key.alias("_hot"), salt_bucket_count(size).alias("_parts")
    )
    return broadcast(
        salt_counts.filter("_parts > 1").orderBy(desc("_parts"), "_hot").limit(HOT_KEYS)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    size: str | None = None,
    strategy: str = "merge",
) -> DataFrame:
    """Compute ``rows.join(table, join_keys, how)`` with salting, for a ``table`` that isn't skewed.

    Rows with a hot key, including null, are spread across salt buckets, and the table's rows for
    that key are replicated to each bucket. Counting the keys takes an extra scan of ``rows``,
    unless ``size`` names a column of ``table`` that holds the counts. ``strategy`` is the join
    hint for ``table``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copies of unmatched table rows."
        )
    schema = rows.schema.toNullable()
    key_hash = xxhash64(
        *(col(name).try_cast(schema[name].dataType) for name in join_keys)
    )
    if size is None:
        hot_keys = hot_key_salt_counts(
            rows.groupBy(key_hash.alias("key")).count(), col("key"), "count"
        )
    else:
        hot_keys = (
            hot_key_salt_counts(table, key_hash, size)
            .groupBy("_hot")
            .agg(F.max("_parts").alias("_parts"))
        )
    n_buckets = coalesce("_parts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, key_hash == col("_hot"), "left")
        return joined.withColumn("_part", salt).drop("_hot", "_parts")

    # Salting by partition ID spreads even identical rows, and is deterministic on task retry.
    salted = with_salt(rows, spark_partition_id() % n_buckets)
    replicated = with_salt(table, explode(sequence(lit(0), n_buckets - 1)))
    return salted.join(replicated.hint(strategy), [*join_keys, "_part"], how).drop(
        "_part"
    )
