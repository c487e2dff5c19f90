"""Cleaning thresholds, rush hours and weekend days as immutable presets.

``CURRENT`` is the rule set of the live pipeline; ``LEGACY`` reproduces the
earlier job, whose weekend is Sunday and Monday and whose rush hours are one
hour longer.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TripRules:
    name: str
    # Kept when min_distance < trip_distance < max_distance.
    max_distance: float
    # Kept when min_passengers < passenger_count (< max_passengers if set).
    max_passengers: int | None
    # Kept when total_amount > 0 (current rules only).
    require_positive_total: bool
    # Kept when fare_amount >= 0 (legacy rules only).
    require_non_negative_fare: bool
    # Kept when PULocationID is set and below this id (legacy rules only).
    max_pickup_id: int | None
    # Kept when min_duration < trip_duration_sec < max_duration.
    min_duration: int
    max_duration: int
    # Inclusive hour ranges of the rush periods on non-weekend days.
    am_rush: tuple[int, int]
    pm_rush: tuple[int, int]
    # dayofweek values (1 = Sunday ... 7 = Saturday) that count as weekend.
    weekend_days: tuple[int, ...]
    # Zone name for a missing or unmatched pickup id; None leaves it null.
    unknown_zone: str | None
    # Watermark delay of the streaming jobs.
    watermark: str


CURRENT = TripRules(
    name="current",
    max_distance=500.0,
    max_passengers=None,
    require_positive_total=True,
    require_non_negative_fare=False,
    max_pickup_id=None,
    min_duration=60,
    max_duration=14400,
    am_rush=(7, 9),
    pm_rush=(16, 19),
    weekend_days=(1, 7),
    unknown_zone="Unknown",
    watermark="2 hours",
)

LEGACY = TripRules(
    name="legacy",
    max_distance=1000.0,
    max_passengers=10,
    require_positive_total=False,
    require_non_negative_fare=True,
    max_pickup_id=264,
    min_duration=60,
    max_duration=14400,
    am_rush=(7, 10),
    pm_rush=(16, 20),
    weekend_days=(1, 2),
    unknown_zone=None,
    watermark="10 minutes",
)

# Labels of the categorical columns.
AM_RUSH = "AM Rush"
PM_RUSH = "PM Rush"
OFF_PEAK = "Off-Peak"
PEAK_CATEGORIES = (AM_RUSH, PM_RUSH, OFF_PEAK)

CREDIT_CARD = "Credit Card"
CASH = "Cash"
OTHER_PAYMENT = "Other"
PAYMENT_LABELS = (CREDIT_CARD, CASH, OTHER_PAYMENT)

SHORT_TRIP = "Short (<2m)"
MEDIUM_TRIP = "Medium (2-10m)"
LONG_TRIP = "Long (>10m)"
