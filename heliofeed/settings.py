"""Configuration for feed selection criteria, alert thresholds and notifications."""

import re
from dataclasses import dataclass

ALL_CATALOGS = "ALL"

# Threshold format: an optional sign, digits, and an optional fractional part.
DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"


@dataclass(frozen=True)
class Selection:
    """Filters that select the analyses for a run. The defaults are those of the weekly job.

    A run's window spans from ``lookback_days`` before the run date through the run date, so
    consecutive weekly windows overlap by one day. Both minimums are inclusive.
    """

    lookback_days: int = 7
    most_accurate_only: bool = True
    min_speed: float = 500
    min_half_angle: float = 30
    catalog: str = ALL_CATALOGS

    def __post_init__(self) -> None:
        if self.lookback_days < 0:
            raise ValueError(
                f"lookback_days must not be negative, got {self.lookback_days}"
            )


WEEKLY_SELECTION = Selection()


@dataclass(frozen=True)
class AlertRule:
    """A rule that triggers an alert when ``column`` is strictly greater than ``limit``.

    The limit is stored as a string so that messages quote it verbatim. It is cast to ``precision``,
    the column's source type, so that a 32-bit 30.1 does not exceed the limit "30.1".
    """

    name: str
    column: str
    limit: str
    label: str
    subject: str
    precision: str = "float"

    def __post_init__(self) -> None:
        if not re.fullmatch(DECIMAL_PATTERN, self.limit):
            raise ValueError(
                f"the limit on {self.column} is no plain decimal: {self.limit!r}"
            )


def build_threshold_rules(max_speed: str, max_half_angle: str) -> tuple[AlertRule, ...]:
    """Build the speed and half-angle rules. Limits have no defaults, as a guess could hide storms."""
    rule_specs = {
        "speed": (max_speed, "Max speed", "ETL MAX SPEED EXCEEDED"),
        "halfAngle": (max_half_angle, "Max half angle", "ETL MAX HALF ANGLE EXCEEDED"),
    }
    return tuple(
        AlertRule(measure, measure, *spec) for measure, spec in rule_specs.items()
    )


@dataclass(frozen=True)
class Monitoring:
    """The alert rules applied to every batch, and the notification sender and recipient."""

    rules: tuple[AlertRule, ...]
    sender: str
    recipient: str
