"""Total power estimation from phase voltage, current and power factor.

Active power is proportional to their product, so the model is a single scale factor.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    ln,
    percentile,
    rint,
    try_divide,
)

from meterflow.functions.times import timestamp_literal
from meterflow.schema import READING_KEY

BALANCED_THREE_PHASE_SCALE = 3 / 1000
"""kW per volt-ampere of an ideal supply; the fallback when there is no training data."""

_POWER_PRODUCT_SQL = "voltage_ln_avg * current_avg * power_factor"
_HAS_INPUTS_SQL = "voltage_ln_avg > 0 AND current_avg > 0 AND power_factor > 0"


def fit_scale(readings: DataFrame) -> float:
    """Return the median ratio of power to the product of voltage, current and power factor.

    Spikes would bias a least-squares fit. The median is computed from a histogram with 0.01%
    bins, so it does not depend on row order.
    """
    ratio = try_divide("power_total", expr(_POWER_PRODUCT_SQL))
    histogram = (
        readings.filter(f"{_HAS_INPUTS_SQL} AND power_total > 0")
        .groupBy(rint(ln(ratio) * 10_000))
        .agg(F.min(ratio).alias("ratio"), count("*").alias("n"))
    )
    median = histogram.agg(percentile("ratio", 0.5, col("n"))).first()[0]
    return median or BALANCED_THREE_PHASE_SCALE


def estimate_power(readings: DataFrame, scale: float) -> DataFrame:
    """Return ``estimated_kw`` and the stored power for readings that have all three inputs."""
    estimate = (expr(_POWER_PRODUCT_SQL) * scale).alias("estimated_kw")
    return readings.filter(_HAS_INPUTS_SQL).select(
        *READING_KEY, "power_total", estimate
    )


def impute_power(readings: DataFrame, train_before: datetime) -> DataFrame:
    """Estimate power where it is missing and, for validation, from ``train_before`` onwards."""
    is_training = col("ts") < timestamp_literal(train_before)
    scale = fit_scale(readings.filter(is_training))
    return estimate_power(readings.filter(~is_training | isnull("power_total")), scale)
