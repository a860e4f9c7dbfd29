"""Parse landed API responses into source items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, greatest, lit, when
from pyspark.sql.types import StructType

from meterflow.defaults import PAGE_SIZE
from meterflow.functions.envelope import parse_items
from meterflow.schema import ITEM_FIELDS, ITEM_SCHEMA

REQUEST_KEY = ("customer_code", "meter_id", "fetch_date")
ITEM_LINEAGE_COLUMNS = ("payload_id", "pos", *REQUEST_KEY)
HTTP_OK = 200
HTTP_THROTTLED = 429


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``payload_id``. This shuffles, so drop or reduce the bodies first."""
    return responses.dropDuplicates(["payload_id"])


def select_responses(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the responses that match a row of ``requests`` on all of its columns."""
    return responses.join(requests, requests.columns, "left_semi")


def response_items(fields: Sequence[str] = ITEM_FIELDS) -> Column:
    """Parse a response's item array with the given ``fields``; null if it failed or has no array."""
    item_schema = StructType([ITEM_SCHEMA[name] for name in fields])
    return when(col("http_status") == HTTP_OK, parse_items(col("body"), item_schema))


def item_count() -> Column:
    """Return the number of items in a response, or 0 if it has no item array."""
    return coalesce(array_size(response_items([])), lit(0)).cast("bigint")


def count_items(responses: DataFrame) -> DataFrame:
    """Return distinct responses with ``n_items`` in place of the body, which is never shuffled."""
    return deduplicate_responses(
        responses.withColumn("n_items", item_count()).drop("body")
    )


def explode_items(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Like ``scan_items``, but without deduplication: duplicate responses yield duplicate items."""
    successful = responses.filter(col("http_status") == HTTP_OK)
    # A plain posexplode makes Spark infer a filter on the array, which parses each body again.
    return (
        successful.select(
            "payload_id", *REQUEST_KEY, response_items(fields).alias("items")
        )
        .selectExpr("*", "array_size(items) AS n_items")
        .selectExpr("* EXCEPT (items)", "posexplode_outer(items) AS (pos, item)")
        .filter("pos IS NOT NULL")
        .selectExpr(*ITEM_LINEAGE_COLUMNS, "n_items", "item.*")
    )


def deduplicate_items(items: DataFrame) -> DataFrame:
    """Deduplicate items by their lineage columns. Only columns used downstream are shuffled."""
    return items.dropDuplicates(list(ITEM_LINEAGE_COLUMNS))


def scan_items(responses: DataFrame, fields: Sequence[str] = ITEM_FIELDS) -> DataFrame:
    """Return one row per item with its lineage, its response's ``n_items`` and the given ``fields``.

    Failed and malformed responses yield no rows. The parser skips fields that are not requested.
    """
    return deduplicate_items(explode_items(responses, fields))


def page_items(items: DataFrame, offset: int = 0, size: int = PAGE_SIZE) -> DataFrame:
    """Return one page of each response by array position; ``n_cut`` counts the items after it."""
    end = offset + size
    n_truncated = greatest(col("n_items") - end, lit(0)).cast("bigint")
    return items.filter(col("pos").between(offset, end - 1)).withColumn(
        "n_cut", n_truncated
    )
