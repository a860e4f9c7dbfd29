"""Load, resample and analyse interval readings from a fleet of three-phase meters on Spark."""

__version__ = "0.1.0"
