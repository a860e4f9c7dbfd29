"""Default settings. Jobs accept them as arguments, so a deployment can override them."""

from datetime import date, timedelta

SLOT_INTERVAL = timedelta(minutes=30)
"""Interval between the time slots of the resampled table."""

INITIAL_DATE = date(2025, 12, 1)
"""First day loaded for a meter that has no stored reading."""

LOOKBACK_DAYS = 1
"""Days before a meter's latest reading at which a load starts, to pick up late-arriving data."""

DEFAULT_MULTIPLIER = 4000
"""kWh per register unit for a meter that has no configured multiplier."""

PAGE_SIZE = 1000
"""Number of items the source returns per page."""

MAX_ATTEMPTS = 5
"""Maximum number of attempts the fetcher makes per request."""

MAX_READING_GAP = timedelta(minutes=90)
"""Maximum gap between two readings that still counts as continuous reporting."""

NUM_SHARDS = 16
"""Shards per day in a new store, keyed by meter. A small change rewrites only its own shard."""

TARGET_FILE_BYTES = 128 * 2**20
"""Target file size when compacting the raw table."""
