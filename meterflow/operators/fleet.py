"""Look up per-meter settings in the meter list, which grows with the fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from meterflow.defaults import DEFAULT_MULTIPLIER
from meterflow.operators.days import populated_days
from meterflow.operators.sequence import with_day
from meterflow.schema import METER_DAY

MAX_BROADCAST_BYTES = 32 * 2**20

SETTING_DEFAULTS = {
    "multiplier": DEFAULT_MULTIPLIER,
    "sector": "unknown",
    "area_code": "unknown",
}
"""Defaults for null settings and unlisted meters. Settings without a default stay null."""


def fits_broadcast(rows: DataFrame) -> bool:
    """Return True if the rows, serialised as JSON, fit within ``MAX_BROADCAST_BYTES``."""
    size_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def _fill_default(rows: DataFrame, name: str) -> DataFrame:
    return (
        rows.fillna(SETTING_DEFAULTS[name], [name])
        if name in SETTING_DEFAULTS
        else rows
    )


def with_setting(rows: DataFrame, meters: DataFrame, name: str) -> DataFrame:
    """Add the setting ``name`` to slots or aggregates, which are not skewed by meter."""
    return _fill_default(
        rows.join(meters.select("meter_id", name), "meter_id", "left"), name
    )


def join_meter_setting(readings: DataFrame, meters: DataFrame, name: str) -> DataFrame:
    """Add ``day`` and the setting ``name`` to readings, which may be heavily skewed by meter.

    If the meter list is too large to broadcast, join on meter and day to spread out hot meters.
    """
    readings = with_day(readings)
    settings = meters.select("meter_id", name)
    if fits_broadcast(settings):
        return _fill_default(
            readings.join(broadcast(settings), "meter_id", "left"), name
        )
    daily_settings = populated_days(readings).join(settings, "meter_id")
    return _fill_default(
        readings.join(daily_settings.hint("merge"), list(METER_DAY), "left"), name
    )
