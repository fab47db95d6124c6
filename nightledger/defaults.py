"""Default dates for the built-in queries."""

from datetime import date, datetime

LAST_LOADED_DATE = date(2024, 2, 28)
FIRST_PENDING_DATE = date(2024, 2, 29)
LAST_PENDING_DATE = date(2024, 3, 2)
LAST_CHECKED_DATE = date(2024, 3, 5)
SNAPSHOT_TIMESTAMP = datetime(2024, 2, 15, 12)
FIRST_SCORED_DATE = date(2024, 2, 22)
