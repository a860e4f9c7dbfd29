"""Tests for models and approximate queries against held-out data and brute-force references."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from meterflow.models import faults, forecast, peers, power, sectors
from meterflow.queries import demand, models, quality
from meterflow.queries.dates import TRAINING_END
from tests.support.build import (
    at,
    make_meters_df,
    december_date,
    raw,
    reading,
    collect_sorted_rows,
    table,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def readings(data_dir):
    pdf = pd.read_parquet(f"{data_dir}/readings_raw.parquet")
    return pdf.assign(day=pdf.ts.dt.date, hour=pdf.ts.dt.hour)


def result(query, spark, data_dir, **options) -> pd.DataFrame:
    return query(spark, data_dir, **options).toArrow().to_pandas()


def l2_normalize(shapes: pd.DataFrame) -> pd.DataFrame:
    return shapes.div(np.linalg.norm(shapes, axis=1), axis=0).dropna()


def compute_load_shapes(readings: pd.DataFrame, group_by) -> pd.DataFrame:
    return l2_normalize(readings.pivot_table("power_total", group_by, "hour"))


def hourly_timestamps(count: int):
    return (at("01") + timedelta(hours=n) for n in range(count))


def assert_peers_near_top_k(actual: pd.DataFrame, shapes: pd.DataFrame):
    similarities = shapes.to_numpy() @ shapes.to_numpy().T
    np.fill_diagonal(similarities, -np.inf)
    actual = actual.sort_values(
        ["meter_id", "similarity", "peer_id"], ascending=[True, False, True]
    )
    meter_idx = shapes.index.get_indexer(actual.meter_id)
    peer_idx = shapes.index.get_indexer(actual.peer_id)
    assert list(actual["rank"]) == [1, 2, 3, 4, 5] * len(shapes)
    assert not actual.duplicated(["meter_id", "peer_id"]).any()
    assert np.allclose(actual.similarity, similarities[meter_idx, peer_idx], atol=1e-12)
    fifth_best = np.partition(similarities, -5, axis=1)[:, -5]
    assert (actual.similarity >= fifth_best[meter_idx] - 1e-4).mean() >= 0.9


def test_peer_recall_on_sample_fleet(spark, data_dir, readings):
    actual = result(models.similar_load_meters, spark, data_dir)
    assert_peers_near_top_k(actual, compute_load_shapes(readings, "meter_id"))


def test_peer_recall_with_few_probed_cells_and_many_duplicate_shapes(spark):
    rng = np.random.default_rng(0)
    clustered_shapes = rng.random((6, 24))[rng.integers(6, size=3000)] + rng.normal(
        0, 0.05, (3000, 24)
    )
    flat_shapes = np.ones((1500, 24)) * rng.random((1500, 1))
    shapes = l2_normalize(
        pd.DataFrame(np.vstack([clustered_shapes, flat_shapes])).rename("M{}".format)
    )
    shapes_table = pa.table(
        {"meter_id": list(shapes.index), "shape": shapes.to_numpy().tolist()}
    )
    peers_df = peers.nearest_shapes(
        spark.createDataFrame(shapes_table), fanout=32, tile_size=500
    )
    assert_peers_near_top_k(peers_df.toArrow().to_pandas(), shapes)


def test_idle_and_incomplete_meters_have_no_peers(spark):
    power_by_meter = {"a": 1, "b": -2, "idle": 0}
    rows = [
        reading(ts, kw, meter)
        for meter, kw in power_by_meter.items()
        for ts in hourly_timestamps(24)
    ]
    rows += [reading(ts, 1, "incomplete") for ts in hourly_timestamps(23)]
    assert collect_sorted_rows(peers.find_similar_meters(raw(spark, *rows))) == [
        ("a", 1, "b", pytest.approx(-1)),
        ("b", 1, "a", pytest.approx(-1)),
    ]


def test_forecast_beats_per_meter_mean_baseline(spark, data_dir, readings):
    forecasts = result(models.load_forecast, spark, data_dir)
    observed = readings.dropna(subset="power_total")
    history = observed[observed.ts < TRAINING_END].groupby("meter_id")
    eligible_meters = history.day.nunique().loc[lambda days: days >= 7].index
    n_hours = forecasts.groupby("meter_id").hour_start.nunique()
    assert n_hours.to_dict() == dict.fromkeys(eligible_meters, 168)
    hourly_means = observed.groupby(
        ["meter_id", observed.ts.dt.floor("h")]
    ).power_total.mean()
    keys = pd.MultiIndex.from_frame(forecasts[["meter_id", "hour_start"]])
    assert np.allclose(forecasts.actual_kw, hourly_means.reindex(keys), equal_nan=True)
    assert np.isfinite(forecasts.forecast_kw).all()
    baseline = forecasts.meter_id.map(history.power_total.mean())
    errors = [
        (forecasts.actual_kw - predicted).abs().sum()
        for predicted in (forecasts.forecast_kw, baseline)
    ]
    assert errors[0] <= 0.8 * errors[1]


def test_forecast_ignores_future_readings_and_covers_unseen_hours(spark):
    rows = [reading(f"0{day} 0{day}:00", 5) for day in range(1, 8)] + [
        reading("08 00:00", 999)
    ]
    rows += [reading(ts, 5, "six days") for ts in hourly_timestamps(6 * 24)]
    actual = collect_sorted_rows(
        forecast.backtest(raw(spark, *rows), at("08"), hours=2)
    )
    assert actual == [("M", at("08 00:00"), 999, 5), ("M", at("08 01:00"), None, 5)]


def test_forecast_gives_weight_to_older_readings(spark):
    power_by_day = {1: 9, 2: 9, 3: 9, 4: 9, 5: 9, 8: 1, 9: 1, 10: 9}
    history_df = raw(
        spark, *(reading(f"{day:02}", kw) for day, kw in power_by_day.items())
    )
    assert collect_sorted_rows(
        forecast.backtest(history_df, at("11"), hours=1), "forecast_kw"
    ) == [(9,)]


def test_imputed_power_is_within_five_percent(spark, data_dir, readings):
    imputed = result(models.impute_power, spark, data_dir)
    eligible = readings[
        (readings[["voltage_ln_avg", "current_avg", "power_factor"]] > 0).all(axis=1)
    ]
    assert (
        len(imputed)
        == ((eligible.ts >= TRAINING_END) | eligible.power_total.isna()).sum()
    )
    assert np.isfinite(imputed.estimated_kw).all()
    observed = imputed[imputed.power_total > 0]
    assert (
        observed.estimated_kw - observed.power_total
    ).abs().sum() <= 0.05 * observed.power_total.sum()


def test_fit_scale_is_robust_to_outliers(spark):
    features = {"voltage_ln_avg": 100, "current_avg": 10, "power_factor": 1}
    rows = [
        reading(ts, kw, **features)
        for ts, kw in zip(hourly_timestamps(5), (1, 1, 500, -4, None))
    ]
    assert power.fit_scale(raw(spark, *rows)) == pytest.approx(0.001)
    assert power.fit_scale(raw(spark)) == power.BALANCED_THREE_PHASE_SCALE


def test_sector_accuracy_on_held_out_meters(spark, data_dir):
    predictions = result(models.classify_sector, spark, data_dir)
    held_out = predictions[predictions.split == "test"]
    assert len(held_out) >= 30 and set(held_out.meter_id.str[-1]) == {"0", "5"}
    assert set(predictions.predicted_sector) <= set(
        predictions[predictions.split == "train"].sector
    )
    assert (held_out.sector == held_out.predicted_sector).mean() >= 0.7


@pytest.mark.parametrize(("label", "expected"), [("office", "office"), (None, None)])
def test_only_training_labels_are_predicted(spark, label, expected):
    labels = {"known": label, "held": "secret", "idle": None}
    meters_df = table(
        spark, "meters", [{"meter_id": m, "sector": s} for m, s in labels.items()]
    )
    rows = [
        reading(ts, ts.hour * (m != "idle"), m)
        for m in labels
        for ts in hourly_timestamps(24)
    ]
    predictions_df = sectors.classify_sectors(
        raw(spark, *rows), meters_df, col("meter_id") == "held"
    )
    assert collect_sorted_rows(predictions_df, "predicted_sector") == [(expected,)] * 3


def test_clusters_are_compact_and_match_saved_centroids(
    spark, data_dir, readings, tmp_path
):
    assignments = result(
        models.load_shape_clusters, spark, data_dir, centres_dir=str(tmp_path / "out")
    )
    shapes = compute_load_shapes(readings, ["meter_id", "day"])
    assert len(assignments) == len(shapes)
    assignments = assignments.set_index(["meter_id", "day"]).loc[shapes.index]
    centroids = np.stack(
        pd.read_parquet(tmp_path / "out").sort_values("cluster").centre
    )
    distances = np.linalg.norm(shapes.to_numpy()[:, None] - centroids, axis=2)
    assert (
        len(centroids) == 6 and (assignments.cluster == distances.argmin(axis=1)).all()
    )
    assert np.allclose(assignments.distance, distances.min(axis=1))
    residuals = shapes - shapes.groupby(assignments.cluster).transform("mean")
    assert np.sum(residuals.to_numpy() ** 2) <= 0.4 * np.sum(
        (shapes - shapes.mean()).to_numpy() ** 2
    )


def test_injected_faults_rank_first(spark):
    rng, rows = random.Random(1), []
    meters = [f"M{n}" for n in range(10)]
    injected_faults = {
        ("M1", december_date(3)): "phase",
        ("M2", december_date(10)): "register",
        ("M3", december_date(16)): "blank",
    }
    for load_scale, meter in enumerate(meters, 1):
        register_kwh = 0.0
        for ts in hourly_timestamps(21 * 24):
            fault = injected_faults.get((meter, ts.date()))
            holiday_factor = 0.5 if ts.day == 11 else 1
            amperes = (
                load_scale * (5 + ts.hour % 12) * holiday_factor * rng.uniform(0.9, 1.1)
            )
            kw = 0.69 * amperes
            register_kwh += kw * (fault != "register")
            measures = dict.fromkeys(
                ["voltage_an", "voltage_bn", "voltage_cn"], rng.gauss(230, 2)
            )
            measures |= dict.fromkeys(["current_a", "current_b", "current_c"], amperes)
            measures |= {"power_total": kw, "energy_kwh": register_kwh}
            if fault == "phase":
                measures |= {"voltage_bn": 0, "current_b": 0}
            rows.append(
                reading(ts, meter=meter) | ({} if fault == "blank" else measures)
            )
    scores_df = faults.fault_scores(
        raw(spark, *rows), make_meters_df(spark, *meters, multiplier=1)
    )
    ranked = collect_sorted_rows(
        scores_df, "rank", "meter_id", "day", "main_signal", "score"
    )
    assert len({rank for rank, *_ in ranked}) == len(ranked) == 210
    assert all(
        row[0] == 1 + sum(other[4] > row[4] for other in ranked) for row in ranked
    )
    signal_by_fault = {
        injected_faults.get((meter, day)): signal
        for _, meter, day, signal, _ in ranked[:3]
    }
    assert signal_by_fault["phase"] in ("voltage_bn", "current_b")
    assert signal_by_fault["register"] in ("energy_kwh", "energy_balance")
    assert signal_by_fault["blank"] == "missing_values"


def test_confirmed_faults_match_on_normalized_meter_id(spark):
    ranked_days_df = spark.range(1, 21).selectExpr(
        "'M' meter_id", "make_date(2025, 12, id) day", "id rank"
    )
    confirmed_faults = [
        ("m ", 1, "frozen"),
        ("M", 1, "frozen"),
        ("M", 3, "frozen"),
        ("M", 30, None),
    ]
    rows = [
        {"meter_id": meter_id, "day": december_date(day), "kind": kind}
        for meter_id, day, kind in confirmed_faults
    ]
    detection_df = faults.detection_by_kind(
        ranked_days_df, table(spark, "confirmed_faults", [*rows, {}]), 0.1
    )
    assert collect_sorted_rows(detection_df) == [
        ("frozen", 2, 2, 1),
        ("unknown", 1, 0, 0),
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, readings):
    actual = result(demand.approx_power_quantiles, spark, data_dir).set_index(
        ["sector", "day"]
    )
    sector_by_meter = (
        pd.read_parquet(f"{data_dir}/meters.parquet").set_index("meter_id").sector
    )
    observed = readings.dropna(subset="power_total")
    groups = observed.groupby(
        [observed.meter_id.map(sector_by_meter).fillna("unknown"), "day"]
    ).power_total
    assert actual.n_values.to_dict() == groups.size().to_dict()
    for key, values in groups:
        tolerance = 0.005 * len(values) + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), actual.loc[key].iloc[1:]):
            min_rank = (values < estimate).sum() + 1
            max_rank = (values <= estimate).sum()
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_approx_active_meters_is_within_five_percent(spark, data_dir, readings):
    actual = result(quality.approx_active_meters, spark, data_dir).set_index("day")
    assert actual.n_readings.to_dict() == readings.groupby("day").size().to_dict()
    meter_days = readings[["day", "meter_id"]].drop_duplicates()
    for day, row in actual.iterrows():
        for estimate, lookback_days in ((row.meters_day, 0), (row.meters_week, 6)):
            exact_count = meter_days[
                meter_days.day.between(day - timedelta(days=lookback_days), day)
            ].meter_id.nunique()
            assert abs(estimate - exact_count) <= max(1, 0.05 * exact_count)
