"""LSM-style storage for the line hashes of earlier batches.

A run is a Parquet directory, bucketed and sorted by hash, that covers a range of batches. Each
batch adds a level 0 run, and ``fanout`` runs of one level are compacted into one run of the next.
Both the run count and the write amplification grow logarithmically with the number of batches.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

LINE_HASH_COLUMNS = ["high", "low"]
_SCHEMA = "high bigint, low bigint, doc_id bigint, batch int"
_RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)-(\d+)-buckets(\d+)-\w+")


class Run(NamedTuple):
    level: int
    first: int
    last: int
    buckets: int
    path: str


class LineRunStore:
    """Manages the sorted runs under ``base_path``. Concurrent writers are not supported.

    ``buckets`` sets the merge parallelism. It defaults to the bucket count of the existing runs, or
    else to the session's shuffle partitions. Runs superseded by compaction are ignored, and are
    deleted if this instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("A compaction needs at least two runs.")
        self._spark = spark
        self._folder = base_path.rstrip("/")
        self._fanout = fanout
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(base_path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._written: set[str] = set()
        existing_buckets = next((run.buckets for run in self.live()), None)
        self.buckets = (
            buckets
            or existing_buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def live(self) -> list[Run]:
        """Return the committed runs that have not been superseded, oldest first."""
        success_markers = (
            self._files.globStatus(self._path(f"{self._folder}/level*/_SUCCESS")) or []
        )
        run_dirs = [marker.getPath().getParent() for marker in success_markers]
        committed_runs = [
            Run(
                *map(int, _RUN_NAME_PATTERN.fullmatch(run_dir.getName()).groups()),
                run_dir.toString(),
            )
            for run_dir in run_dirs
        ]
        live_runs: list[Run] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not live_runs or run.first > live_runs[-1].last:
                live_runs.append(run)
        return live_runs

    def add(self, batch_id: int, owners: DataFrame) -> DataFrame:
        """Insert the hashes in ``owners`` that are not yet stored, and return them with their owner.

        Replaying a stored batch skips the write and returns the same rows. The returned DataFrame
        is only valid until the next compaction.
        """
        runs = self.live()
        next_batch_id = runs[-1].last + 1 if runs else 0
        if not 0 <= batch_id <= next_batch_id:
            raise ValueError(
                f"The next batch is number {next_batch_id}, not {batch_id}."
            )
        if batch_id == next_batch_id:
            with ExitStack() as stack:
                for run in runs:
                    stored_hashes = stack.enter_context(self._opened(run))
                    owners = owners.join(
                        stored_hashes.hint("merge"), LINE_HASH_COLUMNS, "left_anti"
                    )
                self._write(
                    owners.withColumn("batch", lit(batch_id)), 0, batch_id, batch_id
                )
        [path] = [run.path for run in self.live() if run.first <= batch_id <= run.last]
        return (
            self._spark.read.schema(_SCHEMA)
            .parquet(path)
            .filter(col("batch") == batch_id)
        )

    def compact(self) -> None:
        """Merge the newest runs while at least ``fanout`` of them share a level."""
        while True:
            runs = self.live()
            level_runs = [run for run in runs if run.level == runs[-1].level]
            if len(level_runs) < self._fanout:
                return
            with ExitStack() as stack:
                run_dfs = [stack.enter_context(self._opened(run)) for run in level_runs]
                merged = reduce(DataFrame.union, run_dfs).repartition(
                    self.buckets, *LINE_HASH_COLUMNS
                )
                self._write(
                    merged,
                    level_runs[0].level + 1,
                    level_runs[0].first,
                    level_runs[-1].last,
                )
            for run in level_runs:
                if run.path in self._written:
                    self._files.delete(self._path(run.path), True)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark only reads bucketing metadata from the catalog. The tables are external, so dropping
        one keeps its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    @contextmanager
    def _opened(self, run: Run) -> Iterator[DataFrame]:
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_SCHEMA}) USING parquet CLUSTERED BY (high, low) "
                f"SORTED BY (high, low) INTO {run.buckets} BUCKETS LOCATION :path",
                args={"path": run.path},
            )
            yield self._spark.table(name)

    def _write(
        self, df: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        run_name = f"level{level}-batches{first_batch}-{last_batch}-buckets{self.buckets}-{uuid.uuid4().hex}"
        path = self._files.makeQualified(
            self._path(f"{self._folder}/{run_name}")
        ).toString()
        with self._table_name() as name:
            writer = df.write.bucketBy(self.buckets, *LINE_HASH_COLUMNS).sortBy(
                *LINE_HASH_COLUMNS
            )
            writer.saveAsTable(name, format="parquet", path=path)
        self._written.add(path)
