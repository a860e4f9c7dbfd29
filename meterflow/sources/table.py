"""A partitioned Parquet table managed by the session catalog.

Parquet tables have no ``DELETE`` or ``MERGE``, so rows are changed by rewriting the partitions
that contain them. Every change is a SQL statement on the table; the catalog owns the files.

A partition may be sharded by a hash of ``meter_id``. A *cell* is a leaf partition (one shard of one
partition), identified by its directory path. It is the smallest unit a change reads and rewrites.
"""

import secrets
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, concat, count, expr, lit, pmod, xxhash64

from meterflow.workspace import distinct_values, distinct_values_metric

SHARDS_PROPERTY = "meterflow.shards"

GATHER_AT_FILES = 8
"""File count at which a change also compacts a cell, so that small files do not accumulate."""


def _partition_value(cell: str) -> str:
    return cell.partition("/")[0].partition("=")[2]


@dataclass(frozen=True)
class Table:
    """``columns`` is DDL without the partition column. Files are sorted by ``sort_by``."""

    spark: SparkSession
    name: str
    columns: str
    partition: str = "day"
    partition_type: str = "DATE"
    sort_by: tuple[str, ...] = ()
    shards: int = 1

    @property
    def _levels(self) -> dict[str, str]:
        """The partition columns that identify a cell, mapped to their SQL types."""
        return {self.partition: self.partition_type} | (
            {"shard": "INT"} if self.shards > 1 else {}
        )

    def shard(self) -> Column:
        """Return a row's shard number, computed from its ``meter_id``."""
        # Salt the hash so that it is independent of the one that distributes meters across tasks.
        return expr(f"int(pmod(xxhash64(meter_id, 'shard'), {self.shards}))")

    def cell(self, partition: str | None = None, shard: Column | None = None) -> Column:
        """Return a row's cell path, computed from its ``meter_id`` and the column ``partition``."""
        partition_path = expr(
            f"'{self.partition}=' || string({partition or self.partition})"
        )
        if self.shards == 1:
            return partition_path
        shard_col = self.shard() if shard is None else shard
        return concat(partition_path, lit("/shard="), shard_col.cast("string"))

    def cells_of(self, rows: DataFrame) -> list[str]:
        return distinct_values(rows, self.cell())

    def create(self) -> None:
        """Create the table if it does not exist."""
        partition_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in self._levels.items()
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({self.columns}, {partition_ddl})
                USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
                PARTITIONED BY ({", ".join(self._levels)})
                TBLPROPERTIES ('{SHARDS_PROPERTY}' = '{self.shards}')"""
        )

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def recover(self) -> None:
        """Register any partitions that an interrupted write left out of the catalog."""
        self.spark.catalog.recoverPartitions(self.name)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self._scan(partitions).drop("shard")

    def read_cells(self, cells: Collection[str]) -> DataFrame:
        """Read only the given cells. No other files are listed or read."""
        df = self._scan(set(map(_partition_value, cells)))
        if self.shards == 1 or not cells:
            return df.drop("shard")
        with_cell_df = df.withColumn("cell", self.cell(shard=col("shard")))
        return with_cell_df.filter(f"cell IN ({', '.join(map(repr, cells))})").drop(
            "cell", "shard"
        )

    def files(self) -> DataFrame:
        """List each file's ``cell``, ``file_path`` and ``file_size``, reading no data columns."""
        cell = self.cell(shard=col("shard")).alias("cell")
        return (
            self._scan()
            .select(cell, "_metadata.file_path", "_metadata.file_size")
            .distinct()
        )

    def _scan(self, partitions: Collection | None = None) -> DataFrame:
        # A stream writes through its own session, which leaves this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if partitions is None:
            return df
        values = ", ".join(
            f"CAST('{value}' AS {self.partition_type})" for value in partitions
        )
        return df.filter(f"{self.partition} IN ({values})" if values else "false")

    def cells(self) -> list[str]:
        return [
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def partitions(self) -> list[str]:
        return sorted(set(map(_partition_value, self.cells())))

    def append(self, rows: DataFrame, grouped: DataFrame | None = None) -> Row:
        """Append the rows and return the write metrics ``n_rows``, ``partitions`` and ``cells``.

        Missing columns take their defaults. ``grouped`` holds additional rows that are already
        clustered by partition, such as those read from another table; they are not shuffled.
        """
        return self._insert("INTO", self._placed(rows, grouped))

    def replace(
        self, rows: DataFrame, partitions: Collection = (), *, grouped: bool = False
    ) -> None:
        """Overwrite the partitions present in ``rows``, and drop the rest of ``partitions``.

        ``rows`` may be derived from the partitions being replaced. Set ``grouped`` to skip the
        shuffle when they are already clustered by cell.
        """
        clustered_df = self._with_shard(rows) if grouped else self._clustered(rows)
        write_stats = self._insert("OVERWRITE", clustered_df)
        self.drop_partitions(
            [*partitions, *write_stats.partitions], but=write_stats.cells
        )

    def replace_cells(
        self,
        rows: DataFrame,
        cells: Collection[str],
        retained_df: DataFrame | None = None,
    ) -> None:
        """Like ``replace``, but leave the other cells of the same partitions unchanged.

        ``retained_df`` holds existing rows to keep, read directly from those cells' files. They
        are rewritten without a shuffle unless their cell needs compaction.
        """
        if retained_df is not None and (
            fragmented_cells := self._scattered(cells, retained_df.inputFiles())
        ):
            needs_compaction = self.cell().isin(fragmented_cells)
            rows = rows.unionByName(retained_df.filter(needs_compaction))
            retained_df = retained_df.filter(~needs_compaction)
        write_stats = self._insert("OVERWRITE", self._placed(rows, retained_df))
        self._drop_cells(set(cells).difference(write_stats.cells))

    def _scattered(self, cells: Collection[str], paths: Collection[str]) -> list[str]:
        file_counts = Counter(
            "/".join(path.split("/")[-1 - len(self._levels) : -1]) for path in paths
        )
        return [cell for cell in cells if file_counts[cell] >= GATHER_AT_FILES]

    def rewrite(self, file_counts: Mapping[str, int]) -> None:
        """Compact each cell in ``file_counts`` into at most that many files, keeping its rows."""
        file_count_map = expr(
            f"map({', '.join(f'{cell!r}, {n}' for cell, n in file_counts.items())})"
        )
        file_index = pmod(xxhash64(*self.sort_by), file_count_map[self.cell()])
        df = self.read_cells(file_counts).repartition(
            sum(file_counts.values()), self.cell(), file_index
        )
        self._insert("OVERWRITE", self._with_shard(df))

    def drop_partitions(
        self, partitions: Collection, but: Collection[str] = ()
    ) -> None:
        """Drop the partitions, except for the cells in ``but``."""
        partition_values = set(map(str, partitions))
        self._drop_cells(
            {
                c for c in self.cells() if _partition_value(c) in partition_values
            }.difference(but)
        )

    def _drop_cells(self, cells: Collection[str]) -> None:
        if cells:
            values = (cell.replace("=", " = '").replace("/", "', ") for cell in cells)
            specs = ", ".join(f"PARTITION ({value}')" for value in values)
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def get_property(self, key: str) -> str | None:
        return self.properties().get(key)

    def set_properties(self, values: Mapping[str, object | None]) -> None:
        """Persist small pieces of state as table properties.

        Keys whose value is ``None`` are unset first; the others are then set in one statement.
        """
        unset_clause = ", ".join(
            f"'{key}'" for key, value in values.items() if value is None
        )
        set_clause = ", ".join(
            f"'{key}' = '{v}'" for key, v in values.items() if v is not None
        )
        if unset_clause:
            self.spark.sql(
                f"ALTER TABLE {self.name} UNSET TBLPROPERTIES IF EXISTS ({unset_clause})"
            )
        if set_clause:
            self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({set_clause})")

    def _with_shard(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("shard", self.shard()) if self.shards > 1 else rows

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by cell to limit the file count; Spark splits a large cell across tasks."""
        return self._with_shard(rows).hint("rebalance", *self._levels)

    def _placed(self, rows: DataFrame, grouped: DataFrame | None) -> DataFrame:
        """Cluster ``rows`` by cell and union them with any already clustered ``grouped`` rows."""
        clustered_df = self._clustered(rows)
        return (
            clustered_df
            if grouped is None
            else self._with_shard(grouped).unionByName(clustered_df)
        )

    def _observed_cells(self) -> Column:
        """Return a metric of the written cells. Paths are built per cell, as per row is slow."""
        path_expr = " || '/' || ".join(
            f"'{column}=' || string(own.{column})" for column in self._levels
        )
        cells_expr = f"collect_set(struct({', '.join(self._levels)}))"
        return expr(
            f"filter(transform({cells_expr}, own -> {path_expr}), cell -> cell IS NOT NULL)"
        )

    def _insert(self, mode: str, rows: DataFrame, *metrics: Column) -> Row:
        observation = Observation()
        observed_df = rows.observe(
            observation,
            count("*").alias("n_rows"),
            distinct_values_metric(self.partition).alias("partitions"),
            self._observed_cells().alias("cells"),
            *metrics,
        )
        # Hadoop commits all finished task output under its application attempt ID, including any
        # left by a killed application. A random attempt ID keeps that output out of this write.
        options = f"""'mapreduce.job.application.attempt.id' = '{secrets.randbits(31)}',
                      'partitionOverwriteMode' = 'dynamic', 'compression' = 'zstd'"""
        rows.sparkSession.sql(
            f"INSERT {mode} {self.name} WITH ({options}) BY NAME SELECT * FROM {{rows}}",
            rows=observed_df.sortWithinPartitions(*self._levels, *self.sort_by),
        )
        return Row(**observation.get)
