"""Lossless export and import of raw readings as tab-separated text with a header."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.schema import RAW_COLUMNS, TABLE_SCHEMAS

ROWS_PER_FILE = 100_000
"""Fields may contain line breaks, so files are not splittable. This keeps each read task short."""

_CSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_delimited(readings: DataFrame, path: str) -> None:
    """Write the readings to the directory ``path``, which must not exist. Nulls are empty fields."""
    writer = readings.selectExpr(*RAW_COLUMNS).write.option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    writer.options(**_CSV_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_delimited``, failing on any malformed record."""
    reader = spark.read.schema(TABLE_SCHEMAS["readings_raw"]).options(**_CSV_OPTIONS)
    # meter_id is never null, so an empty field in that column is an empty string.
    return reader.csv(path, multiLine=True, mode="FAILFAST").fillna("", ["meter_id"])
