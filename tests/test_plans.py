"""Tests for the physical plan properties that jobs need to scale to a large meter fleet."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from meterflow import workspace
from meterflow.operators import fleet
from meterflow.plans import rebuild
from meterflow.queries.catalog import all_queries
from meterflow.queries.definitions import definition
from tests.support.build import at, december_date, raw, reading, collect_sorted_rows
from tests.support.compare import assert_same_table, run_sql

QUERIES = all_queries()
REPORT_MODULES = ("source", "series", "quality", "energy", "demand", "supply")
REPORT_NAMES = [
    name for name, query in QUERIES.items() if query.__module__.endswith(REPORT_MODULES)
]


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain_query(name: str) -> str:
        QUERIES[name](spark, f"{data_root}/sf0.001").explain()
        return capsys.readouterr().out

    return explain_query


def get_scanned_days(df) -> set[str]:
    file_names = df.selectExpr("input_file_name()").distinct().collect()
    return {
        re.search(r"day=2025-12-(\d+)", file_name)[1] for (file_name,) in file_names
    }


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(plan_of, name):
    forbidden_pattern = (
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython"
    )
    assert not re.search(forbidden_pattern, plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "fill_provenance",
        "reading_gaps",
        "daily_consumption",
        "late_arrivals",
        "asof_previous",
    ],
)
def test_rows_are_aggregated_before_shuffle_by_meter(plan_of, name):
    shuffle_inputs = re.split(
        r"Exchange hashpartitioning\(meter_id#\d+, \d+\)", plan_of(name)
    )[1:]
    assert shuffle_inputs
    assert all(
        "Aggregate" in subplan.partition("FileScan")[0] for subplan in shuffle_inputs
    )


def test_power_report_prunes_unused_columns(plan_of):
    schemas = set(re.findall(r"ReadSchema: (\S+)", plan_of("fleet_load_curve")))
    assert schemas == {"struct<meter_id:string,ts:timestamp_ntz,power_total:double>"}


def assert_time_filter_pushed_down(plan: str):
    pushed_filters = re.findall(
        r"PushedFilters: (.*), ReadSchema: .*ts:timestamp_ntz", plan
    )
    assert pushed_filters and all(
        "GreaterThanOrEqual(ts," in filters for filters in pushed_filters
    )


@pytest.mark.parametrize("name", ["join_slots"])
def test_time_filter_is_pushed_down_to_scan(plan_of, name):
    assert_time_filter_pushed_down(plan_of(name))


def test_range_rebuild_does_not_resample_full_history(spark, data_root, capsys):
    readings_df = spark.read.parquet(f"{data_root}/sf0.001/readings_raw.parquet")
    rebuild.readings_for_range(readings_df, at("20 06:00"), at("22")).explain()
    assert_time_filter_pushed_down(capsys.readouterr().out)


@pytest.mark.parametrize("name", ["scan_payloads", "clean_readings", "page_items"])
def test_bodies_are_parsed_before_any_shuffle(plan_of, name):
    parser_input_plan = plan_of(name).rpartition("from_json")[2]
    assert "FileScan" in parser_input_plan and "Exchange" not in parser_input_plan


def test_bodies_are_parsed_in_single_plan_node(plan_of):
    assert (
        sum("from_json" in line for line in plan_of("clean_readings").splitlines()) == 1
    )


def test_downsampling_does_not_sort_or_aggregate_in_scan_stage(plan_of):
    _, scan_stage = plan_of("first_per_bucket").split("Exchange")
    assert "FileScan" in scan_stage and not re.search("Aggregate|Sort", scan_stage)


def test_keys_are_partially_deduplicated_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("net_energy_daily"))


def test_rebuild_reads_only_target_and_previous_reading_partitions(
    spark, store, tmp_path, monkeypatch
):
    readings = [reading(f"{day:02} 12:00", day) for day in (1, 3, 8, 10)]
    readings.append(reading("03", meter="unrelated"))
    store.raw.append(raw(spark, *readings, reading("05", meter="retired")))
    assert get_scanned_days(store.raw.read_range(at("03"), at("10"))) == {
        "03",
        "05",
        "08",
    }
    resampled_keys = []
    original_resample = rebuild.resample_range

    def resample_spy(df, start, end):
        resampled_keys.extend(collect_sorted_rows(df, "meter_id", "day"))
        return original_resample(df, start, end)

    # Corrupt the files the job should skip, so that reading any of them fails the test.
    for file in (tmp_path / store.name / "readings_raw").glob("day=*[150]/*/*.parquet"):
        file.write_text("not a Parquet file")
    populated_df = raw(spark, *readings, reading("05", meter="retired"))
    monkeypatch.setattr(rebuild, "resample_range", resample_spy)
    rebuild.rebuild_yesterday(
        store.grid, store.raw.read(), december_date(9), populated_df
    )
    assert resampled_keys == [("M", december_date(3)), ("M", december_date(8))]


@pytest.mark.parametrize(
    "name", ["billing_energy", "voltage_excursions", "monthly_bill"]
)
def test_results_match_when_lookup_tables_exceed_broadcast_limit(
    spark, data_root, monkeypatch, name
):
    monkeypatch.setattr(fleet, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.delattr(F, "broadcast")
    tables_dir = f"{data_root}/sf0.01"
    assert_same_table(
        QUERIES[name](spark, tables_dir).toArrow(),
        run_sql(tables_dir, definition(name)),
    )


def test_temp_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_temp_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "rows"
        )


def test_scratch_cleans_up_only_its_own_directory(spark):
    unrelated_df = workspace.materialize(spark.range(2))
    with pytest.raises(ZeroDivisionError), workspace.scratch(spark) as scratch_space:
        scratch_df = scratch_space.keep(spark.range(3))
        assert scratch_df.count() == 3
        raise ZeroDivisionError
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        scratch_df.collect()
    assert unrelated_df.count() == 2
    assert spark.conf.get("spark.checkpoint.dir") in unrelated_df.inputFiles()[0]
