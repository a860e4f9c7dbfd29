"""Tests for the CLI, run in-process on the test SparkSession."""

import uuid

import pytest
from pyspark.sql import DataFrame

from meterflow.cli import main
from meterflow.sources.database import URL_SETTING, DatabaseTable
from tests.support.build import (
    at,
    december_date,
    raw,
    reading,
    collect_sorted_rows,
    make_staged_df,
    table,
)

FIRST, SECOND = at("02 00:00"), at("02 00:30")


@pytest.fixture
def run(store, tmp_path):
    """Return a function that runs a CLI job on the store and returns the grid's power by timestamp.

    DataFrame options are passed to the job as Parquet files.
    """

    def run_job(command, *flags, **options):
        for name, value in options.items():
            if isinstance(value, DataFrame):
                options[name] = tmp_path / command / name
                value.write.parquet(str(options[name]))
        options["store"] = store.name
        main(
            [command, *flags, *(f"--{name}={value}" for name, value in options.items())]
        )
        return dict(collect_sorted_rows(store.grid.read(), "ts", "power_total"))

    return run_job


def test_publish_syncs_database_after_rebuild(spark, run, request):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    spark.conf.set(URL_SETTING, url)
    request.addfinalizer(lambda: spark.conf.unset(URL_SETTING))
    run("correct", readings=make_staged_df(spark, reading(SECOND, 2)))
    run("publish", "--create", start=december_date(1), end=december_date(3))
    run("append", readings=make_staged_df(spark, reading(FIRST, 1)))
    run("rebuild-all")
    run("publish", start=december_date(1), end=december_date(3))
    for table_name in ("readings_raw", "readings_30min"):
        published_df = DatabaseTable(spark, url, table_name).read()
        assert collect_sorted_rows(published_df, "ts", "power_total") == [
            (FIRST, 1),
            (SECOND, 2),
        ]


def test_query_writes_result_to_new_directory(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    output_dir = str(tmp_path / "result")
    main(["query", "resume_point", "--tables", tables_dir, "--output", output_dir])
    meters_df = spark.read.parquet(f"{tables_dir}/meters.parquet")
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "meter_id"
    ) == collect_sorted_rows(meters_df, "meter_id")


def test_rejects_timezone_aware_timestamp(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "delete-range",
                "--store=s",
                "--start=2025-12-01T00:00Z",
                "--end=2025-12-02",
            ]
        )
    assert "--start" in capsys.readouterr().err
