"""Run parameters. No job derives its cut-offs from the system clock, so every run is reproducible."""

from __future__ import annotations

import calendar
from dataclasses import asdict, dataclass
from datetime import date, timedelta

REPORTING_ZONE = "America/New_York"

FULL_RUN = "Risk Features"
INTRADAY_RUN = "Gameplay"


@dataclass(frozen=True)
class Conventions:
    """Settings that differ between the original and the converted reporting rules.

    The defaults are the original rules, which the published marts follow.
    """

    zone: str = REPORTING_ZONE
    lookback_column: str = "updated_ts"
    window_days: int | None = None
    risk_days: int | None = None
    patterns_ignore_case: bool = True
    count_minute_boundaries: bool = True
    label_low_leg_counts: bool = True
    title_online_competitions: bool = True
    missing_price: str | None = None
    missing_percent: str | None = None
    missing_stake_factor: str = "1.00"


ORIGINAL_CONVENTIONS = Conventions()
CONVERTED_CONVENTIONS = Conventions(
    zone="UTC",
    lookback_column="settled_ts",
    window_days=90,
    risk_days=395,
    patterns_ignore_case=False,
    count_minute_boundaries=False,
    label_low_leg_counts=False,
    title_online_competitions=False,
    missing_price="51.01 +",
    missing_percent="> 100%",
    missing_stake_factor="0.31 - 0.99",
)


@dataclass(frozen=True)
class RunParams:
    """The run date and the lookback and retention windows relative to it."""

    as_of: date
    lookback_days: int = 3
    detail_days: int = 14
    recent_months: int = 15
    risk_months: int = 13
    run_type: str = FULL_RUN
    conventions: Conventions = ORIGINAL_CONVENTIONS

    def days_ago(self, days: int) -> date:
        return self.as_of - timedelta(days=days)

    def months_ago(self, months: int) -> date:
        """Return the date ``months`` months before ``as_of``, clamped to the last day of that month."""
        year, month = divmod(self.as_of.year * 12 + self.as_of.month - 1 - months, 12)
        return date(
            year,
            month + 1,
            min(self.as_of.day, calendar.monthrange(year, month + 1)[1]),
        )

    @property
    def loaded_from(self) -> date:
        """Start of the lookback window. Rows loaded on or after this date trigger a refresh of their settlement day."""
        return self.days_ago(self.lookback_days)

    @property
    def detail_from(self) -> date:
        """Start of the retention window for selection-level detail."""
        return self.days_ago(self.detail_days)

    @property
    def recent_from(self) -> date:
        """Start of the recent mart's retention window; always the first of a month."""
        return self.months_ago(self.recent_months).replace(day=1)

    def to_dict(self) -> dict:
        return {**asdict(self), "as_of": self.as_of.isoformat()}

    @classmethod
    def from_dict(cls, values: dict) -> RunParams:
        parsed_fields = {
            "as_of": date.fromisoformat(values["as_of"]),
            "conventions": Conventions(**values["conventions"]),
        }
        return cls(**{**values, **parsed_fields})


# Parameters of the cutover run, used as the default when a job is called without any.
CUTOVER_RUN = RunParams(as_of=date(2025, 11, 4))
