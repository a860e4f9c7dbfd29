"""JDBC access to the raw and 30-minute tables in a relational database.

For some databases, Spark shifts timestamps by the JVM time zone on write and reverses it on read.
Run the JVMs in UTC so that other clients see the same timestamps.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from meterflow.functions.times import (
    DAY,
    day_of,
    timestamp_literal,
    interval_literal,
    truncate_to_day,
    within,
)
from meterflow.operators.merge import find_key_violations, select_new_readings
from meterflow.schema import READING_KEY

URL_SETTING = "spark.meterflow.jdbc.url"
"""Session config key for the JDBC URL used by the CLI and the queries."""

# Database collations may ignore case or trailing spaces. A hash of the meter-day keeps such meter
# IDs distinct in the unique key, and also partitions the table evenly for parallel reads.
_UNIQUE_KEY = ("key_hash", *READING_KEY)
_HASH_LIMIT = 2**62
# Microsecond timestamp types by JDBC subprotocol, for databases that lack the standard type. For
# some of these, Spark's default mapping would round the key.
_TIMESTAMP_TYPES = {
    "sqlserver": "DATETIME2(6)",
    "mysql": "DATETIME(6)",
    "mariadb": "DATETIME(6)",
    "derby": "TIMESTAMP",
}


def _fields_with_key_hash(schema: StructType) -> list[StructField]:
    return [*schema, StructField("key_hash", LongType())]


def _with_key_hash(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "key_hash", pmod(xxhash64("meter_id", day_of()), lit(_HASH_LIMIT))
    )


@dataclass(frozen=True)
class DatabaseTable:
    """A database table of readings or slots with a unique key on ``(meter_id, ts)``.

    ``properties`` are JDBC connection properties, and ``connections`` sets the read and write
    parallelism. A batch containing a meter ID longer than ``code_bytes`` bytes is rejected.
    """

    spark: SparkSession
    url: str
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    code_bytes: int = 255

    def create(self, schema: str) -> None:
        """Create the table using the database's native types. It must not already exist."""
        self._execute(*self.definition(StructType.fromDDL(schema)))

    def definition(self, schema: StructType) -> list[str]:
        """Return the DDL statements for the table, its unique key and its timestamp index."""
        column_defs = (
            f"{self._quoted([column.name])} {self._column_type(column)}"
            for column in _fields_with_key_hash(schema)
        )
        unqualified_name = self.name.rpartition(".")[2]
        return [
            f"CREATE TABLE {self.name} ({', '.join(column_defs)})",
            f"CREATE UNIQUE INDEX {unqualified_name}_key ON {self.name} ({self._quoted(_UNIQUE_KEY)})",
            f"CREATE INDEX {unqualified_name}_ts ON {self.name} ({self._quoted(['ts'])})",
        ]

    def read(self) -> DataFrame:
        """Read the table over parallel connections, with predicate pushdown and column pruning."""
        reader = self.spark.read.option("preferTimestampNTZ", True).option(
            "fetchsize", 10_000
        )
        df = reader.jdbc(
            self.url,
            self.name,
            column="key_hash",
            lowerBound=0,
            upperBound=_HASH_LIMIT,
            numPartitions=self.connections,
            properties=dict(self.properties),
        )
        return df.drop("key_hash")

    def append_if_absent(self, df: DataFrame, order_by: Sequence[str]) -> int:
        """Insert the first row by ``order_by`` for each new key and return the number inserted.

        Only existing keys in the batch's time range are fetched, and only new rows are sent.
        """
        min_ts, max_ts = df.agg(F.min("ts"), F.max("ts")).first()
        if min_ts is None:
            return 0
        # Pad the range: Spark applies the time zone shift to stored values but not filter literals.
        range_filter = col("ts").between(
            timestamp_literal(min_ts) - interval_literal(DAY),
            timestamp_literal(max_ts) + interval_literal(DAY),
        )
        return self.insert(
            select_new_readings(df, self.read().filter(range_filter), order_by)
        )

    def insert(self, df: DataFrame) -> int:
        """Insert the rows atomically. A unique key violation rolls back the whole batch."""
        with self._staged(df) as staging:
            return self._execute(self._copy_from(staging))

    def replace_range(self, df: DataFrame, start: datetime, end: datetime) -> int:
        """Overwrite ``[start, end)`` with the rows of ``df`` in that range, in one transaction."""
        if start >= end:
            return 0
        # Stage the bounds as rows so that they get the same conversion as stored timestamps.
        bounds_df = self.spark.tvf.explode(
            array(timestamp_literal(start), timestamp_literal(end))
        )
        with (
            self._staged(
                bounds_df.selectExpr("'' AS meter_id", "col AS ts")
            ) as bounds_table,
            self._staged(df.filter(within(start, end))) as staging,
        ):
            ts_col = self._quoted(["ts"])
            delete_sql = f"""DELETE FROM {self.name}
                         WHERE {ts_col} >= (SELECT MIN({ts_col}) FROM {bounds_table.name})
                           AND {ts_col} < (SELECT MAX({ts_col}) FROM {bounds_table.name})"""
            return self._execute(delete_sql, self._copy_from(staging))

    def replace_meter_days(self, df: DataFrame, meter_days: DataFrame) -> int:
        """Overwrite the given ``(meter_id, day)`` pairs with ``df``, in one transaction."""
        with (
            self._staged(
                meter_days.select("meter_id", truncate_to_day("day").alias("ts"))
            ) as days_table,
            self._staged(df) as staging,
        ):
            hash_col = self._quoted(["key_hash"])
            meter_col = self._quoted(["meter_id"])
            delete_sql = f"""DELETE FROM {self.name}
                         WHERE {hash_col} IN (SELECT {hash_col} FROM {days_table.name} listed
                                         WHERE listed.{meter_col} = {self.name}.{meter_col})"""
            return self._execute(delete_sql, self._copy_from(staging))

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _quoted(self, columns: Iterable[str]) -> str:
        return ", ".join(map(self._dialect().quoteIdentifier, columns))

    def _column_type(self, column: StructField) -> str:
        if column.dataType == TimestampNTZType():
            return _TIMESTAMP_TYPES.get(self.url.split(":")[1], "TIMESTAMP(6)")
        if column.dataType == StringType():
            return f"VARCHAR({self.code_bytes})"
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        data_type = jvm_sql.types.DataType.fromJson(column.dataType.json())
        jdbc_type = jvm_sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            data_type, self._dialect()
        )
        return jdbc_type.databaseTypeDefinition()

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[Self]:
        """Yield a staging table holding ``df``. It has no unique key, so task retries are safe."""
        staging = replace(self, name=f"{self.name}_{uuid.uuid4().hex[:8]}")
        self._execute(staging.definition(df.schema)[0])
        try:
            staging._write(df)
            yield staging
        finally:
            self._execute(f"DROP TABLE {staging.name}")

    def _copy_from(self, staging: Self) -> str:
        """Build the INSERT from ``staging``. DISTINCT is used only if a retry left duplicates."""
        staged_df = staging.read()
        columns = self._quoted([*staged_df.columns, "key_hash"])
        select_clause = (
            "SELECT" if find_key_violations(staged_df).isEmpty() else "SELECT DISTINCT"
        )
        return f"INSERT INTO {self.name} ({columns}) {select_clause} {columns} FROM {staging.name}"

    def _write(self, df: DataFrame) -> None:
        """Append ``df``. Meter ID length is validated before the shuffle, so before any write."""
        error_message = concat(
            lit(f"Meter code exceeds code_bytes={self.code_bytes}: "), "meter_id"
        )
        length_check = when(
            octet_length("meter_id") > self.code_bytes, raise_error(error_message)
        )
        validated_df = df.withColumn(
            "meter_id", length_check.otherwise(col("meter_id"))
        )
        hashed_df = _with_key_hash(
            validated_df.repartition(self.connections, *READING_KEY)
        )
        writer = hashed_df.write.option("batchsize", 10_000)
        writer.jdbc(self.url, self.name, "append", dict(self.properties))

    def _execute(self, *statements: str) -> int:
        """Run the statements in one transaction and return the last one's affected row count."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        try:
            row_counts = [
                connection.createStatement().executeUpdate(sql) for sql in statements
            ]
            connection.commit()
            return row_counts[-1]
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
