"""Running a stream until it has caught up, and feeding it from a table that already exists."""

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from meterflow.sources.landing import land_responses, stream_landing
from meterflow.workspace import new_temp_path

StreamingJob = Callable[[DataFrame], DataStreamWriter]

DEFAULT_NUM_BATCHES = 3


def stream_id(spark: SparkSession) -> str:
    """Return the query ID, which is stable for a given checkpoint. Call inside ``foreachBatch``."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Start from ``checkpoint_dir``, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split ``df`` into up to ``num_batches`` similarly sized, consecutive ``order_col`` ranges."""
    quantiles = [index / num_batches for index in range(1, num_batches + 1)]
    upper_bounds = df.agg(percentile_approx(order_col, quantiles, 100)).first()[0] or []
    for low, high in pairwise([None, *sorted(set(upper_bounds))[:-1], None]):
        batch_df = df if low is None else df.filter(col(order_col) > low)
        yield batch_df if high is None else batch_df.filter(col(order_col) <= high)


def replay_table(
    df: DataFrame,
    order_col: str,
    job: StreamingJob,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay a table as Parquet files in ``order_col`` order, restarting the job for each batch."""
    spark = df.sparkSession
    replay_dir = new_temp_path(spark, "replay")
    for batch_df in split_into_batches(df, order_col, num_batches):
        batch_df.write.parquet(f"{replay_dir}/arrived", mode="append")
        stream = spark.readStream.schema(df.schema).parquet(f"{replay_dir}/arrived")
        run_available_now(job(stream), f"{replay_dir}/checkpoint")


def replay_responses(
    responses: DataFrame, job: StreamingJob, num_batches: int = DEFAULT_NUM_BATCHES
) -> None:
    """Write archived responses to a landing zone in arrival order, restarting the job per batch."""
    spark = responses.sparkSession
    replay_dir = new_temp_path(spark, "replay")
    for batch_df in split_into_batches(responses, "payload_id", num_batches):
        land_responses(batch_df, f"{replay_dir}/landing", compress=True)
        run_available_now(
            job(stream_landing(spark, f"{replay_dir}/landing")),
            f"{replay_dir}/checkpoint",
        )
