"""Default dates for the predefined queries."""

from datetime import date, datetime

TODAY = date(2026, 1, 5)
YESTERDAY = date(2026, 1, 4)
RUN_DATES = (date(2026, 1, 3), YESTERDAY, TODAY)

MONTH_START = datetime(2025, 12, 1)
MONTH_END = datetime(2026, 1, 1)

REBUILD_START = datetime(2025, 12, 3)
REBUILD_END = datetime(2026, 1, 4)

CORRECTION_START = datetime(2025, 12, 11, 6)
CORRECTION_END = datetime(2026, 1, 4, 3)

TRAINING_END = datetime(2025, 12, 29)
