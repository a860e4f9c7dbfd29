"""Anomaly scoring of meter-days to prioritise field inspections.

Each day's features are the deviations of its measures from the meter's own baseline. The model is
the fleet-wide covariance of those deviations, and the score is the Mahalanobis distance. A
holiday, when currents, powers and registers drop together, therefore scores low, while a lost
phase or a register that stops tracking power scores high.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    pandas_udf,
    stddev,
    trim,
    upper,
)

from meterflow.functions.times import day_type, seconds_between
from meterflow.operators.fleet import with_setting
from meterflow.operators.offsets import with_offset
from meterflow.operators.sequence import with_day
from meterflow.schema import MEASURES, METER_DAY, REGISTERS
from meterflow.workspace import materialize

SIGNALS = (
    *MEASURES,
    "power_variation",
    "nominal_voltage",
    "energy_balance",
    "missing_values",
)

# Signals lie in [-1, 1], so this variance floor also keeps every score below 1000.
_MIN_VARIANCE = 1e-4


def _relative_difference_sql(value: str, baseline: str, scale: str = "0") -> str:
    """Build SQL for a relative difference in [-1, 1], defaulting to 0 where it is undefined."""
    return f"coalesce(try_divide({value} - {baseline}, abs({value}) + abs({baseline}) + abs({scale})), 0)"


def daily_signals(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return one row per meter-day that has readings, with an array of the ``SIGNALS``."""
    delta_sql = "max_by({0}, if({0} IS NULL, NULL, ts)) - min_by({0}, if({0} IS NULL, NULL, ts))"
    agg_templates = {
        name: (delta_sql if name in REGISTERS else "avg({0})") for name in MEASURES
    }
    n_values = " + ".join(f"count({name})" for name in MEASURES)
    daily_stats = (
        with_day(readings)
        .groupBy(*METER_DAY)
        .agg(
            *(
                expr(f"{template.format(name)} AS {name}")
                for name, template in agg_templates.items()
            ),
            stddev("power_total").alias("power_variation"),
            expr(f"1 - ({n_values}) / count(*) / {len(MEASURES)} AS missing_values"),
            (seconds_between(F.min("ts"), F.max("ts")) / 3600).alias("hours"),
        )
    )
    metrics = (*MEASURES, "power_variation")
    baselines = [
        f"median({c}) OVER (PARTITION BY meter_id, day_type) AS usual_{c}"
        for c in metrics
    ]
    # A band register is idle for much of the day, so normalise it against the total energy.
    scales = dict.fromkeys(REGISTERS[1:], "usual_energy_kwh")
    signals = [
        *(
            _relative_difference_sql(name, f"usual_{name}", scales.get(name, "0"))
            for name in metrics
        ),
        _relative_difference_sql(
            "voltage_ll_avg", "nullif(double(nominal_voltage), 0)"
        ),
        _relative_difference_sql(
            "energy_kwh", "if(power_total > 0, power_total, NULL)"
        ),
        "missing_values",
    ]
    # Down-weight partial days: they naturally differ from full days and are weaker evidence.
    damping_sql = "signal -> signal * sqrt(least(hours + 0.5, 24) / 24)"
    return (
        with_setting(
            with_setting(daily_stats, meters, "multiplier"), meters, "nominal_voltage"
        )
        .withColumns(
            {r: expr(f"try_divide({r} * multiplier, hours)") for r in REGISTERS}
        )
        .withColumn("day_type", day_type("day"))
        .selectExpr("*", *baselines)
        .selectExpr(
            *METER_DAY,
            f"transform(array({', '.join(signals)}), {damping_sql}) AS signals",
        )
    )


@dataclass(frozen=True)
class FaultModel:
    """The mean and the inverse covariance of the signals."""

    mean: np.ndarray
    precision: np.ndarray

    def score(self, meter_days: DataFrame) -> DataFrame:
        """Replace ``signals`` with the ``score`` and its largest contributor, ``main_signal``."""
        mean = self.mean
        precision = self.precision
        signal_names = np.array(SIGNALS)

        @pandas_udf("score DOUBLE, main_signal STRING")
        def score_batch(signals: pd.Series) -> pd.DataFrame:
            deviations = np.stack(signals) - mean
            contributions = deviations @ precision * deviations
            scores = np.sqrt(np.abs(contributions.sum(axis=1)))
            return pd.DataFrame(
                {
                    "score": scores,
                    "main_signal": signal_names[contributions.argmax(axis=1)],
                }
            )

        scored = meter_days.withColumn("signals", score_batch("signals"))
        return scored.selectExpr("* EXCEPT (signals)", "signals.*")


def fit_fault_model(meter_days: DataFrame) -> FaultModel:
    """Fit the model on all meter-days, so that common patterns are treated as normal."""

    def compute_partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Prepend a column of ones so the Gram matrix also holds the count and the column sums.
            features = np.insert(np.stack(batch["signals"]), 0, 1.0, axis=1)
            gram = (features.T @ features).ravel()
            yield pd.DataFrame({"cell": np.arange(gram.size), "total": gram})

    partial_sums = meter_days.mapInPandas(
        compute_partial_gram, "cell BIGINT, total DOUBLE"
    )
    gram = np.zeros((len(SIGNALS) + 1,) * 2)
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        gram.flat[cell] = total
    moments = gram / max(gram[0, 0], 1)
    mean = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(mean, mean)
    return FaultModel(
        mean, np.linalg.inv(covariance + _MIN_VARIANCE * np.eye(len(SIGNALS)))
    )


def _with_rank(scored: DataFrame) -> DataFrame:
    """Rank by descending score. Only distinct scores are sorted, within narrow range buckets."""
    negated_score = -col("score")
    counts = scored.groupBy("score").count()
    offsets = with_offset(
        counts, [], floor(negated_score * 1000), [negated_score], col("count")
    )
    return scored.join(offsets.selectExpr("score", "offset + 1 AS rank"), "score")


def fault_scores(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return each meter-day's ``score``, ``main_signal`` and ``rank``. Ties share a rank."""
    meter_days = materialize(daily_signals(readings, meters))
    scored = materialize(fit_fault_model(meter_days).score(meter_days))
    return _with_rank(scored).select(*METER_DAY, "rank", "score", "main_signal")


def detection_by_kind(
    scores: DataFrame, reports: DataFrame, top_fraction: float = 0.05
) -> DataFrame:
    """Count the confirmed fault days per ``kind`` in the ``top_fraction`` of ``fault_scores``.

    Reports are entered manually, so meter codes are trimmed and matched case-insensitively.
    Of the ``n_days`` confirmed, ``n_scored`` have readings and ``n_found`` would have been
    inspected.
    """
    code = upper(trim("meter_id")).alias("code")
    confirmed = reports.select(
        code, "day", coalesce("kind", lit("unknown")).alias("kind")
    )
    ranks = scores.groupBy(code, "day").agg(F.min("rank").alias("rank"))
    fault_days = confirmed.dropna().distinct().join(ranks, ["code", "day"], "left")
    return fault_days.groupBy("kind").agg(
        count("*").alias("n_days"),
        count("rank").alias("n_scored"),
        count_if(col("rank") <= top_fraction * scores.count()).alias("n_found"),
    )
