"""Shared settings, filters and aggregations for the moderation jobs."""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.operators.aggregates import monthly_totals, weighted_count
from civicmill.operators.filters import filter_date_range, filter_flags
from civicmill.sources.moderation_schema import REMOVAL_FLAGS

ACTIONS = "moderation_actions"
MONTH = "application_month"
FULLY_AUTOMATED = "AUTOMATED_DECISION_FULLY"

# Monthly active users per reported platform. Platform names are matched by substring; the first match wins.
MONTHLY_USERS = {
    "Facebook": 259_000_000,
    "LinkedIn": 45_200_000,
    "YouTube": 416_600_000,
    "TikTok": 135_900_000,
    "Instagram": 259_000_000,
    "Snapchat": 102_000_000,
}


@dataclass(frozen=True)
class Settings:
    """Configuration for the moderation jobs. Periods are start-inclusive and end-exclusive.

    Breakdowns use the *recent* period and time series use the *series* period, both filtered on
    ``application_date``. Platform totals cover content posted on or after ``content_since``.
    """

    content_since: dt.date = dt.date(2026, 1, 1)
    recent_start: dt.date = dt.date(2026, 1, 1)
    recent_end: dt.date = dt.date(2026, 5, 1)
    series_start: dt.date = dt.date(2024, 1, 1)
    series_end: dt.date = dt.date(2026, 5, 1)
    monthly_users: Mapping[str, int] = field(default_factory=MONTHLY_USERS.copy)
    n_top_keywords: int = 15

    @property
    def platform_rules(self) -> dict[str, str]:
        return {platform: platform for platform in self.monthly_users}

    @property
    def first_month(self) -> dt.date:
        return self.series_start.replace(day=1)

    @property
    def last_month(self) -> dt.date:
        return (self.series_end - dt.timedelta(days=1)).replace(day=1)


DEFAULTS = Settings()


def filter_removals(facts: DataFrame) -> DataFrame:
    """Keep decisions that removed or disabled content."""
    return filter_flags(facts, REMOVAL_FLAGS)


def filter_attributed(facts: DataFrame) -> DataFrame:
    """Keep rows with a positive ``count`` and a non-null ``platform_name``."""
    return facts.filter((F.col("count") > 0) & F.col("platform_name").isNotNull())


def filter_recent_period(facts: DataFrame, settings: Settings) -> DataFrame:
    return filter_date_range(
        facts, "application_date", settings.recent_start, settings.recent_end
    )


def filter_series_period(facts: DataFrame, settings: Settings) -> DataFrame:
    return filter_date_range(
        facts, "application_date", settings.series_start, settings.series_end
    )


def sum_actions_by(facts: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sum decision counts grouped by ``keys``."""
    return weighted_count(facts, keys, "count", ACTIONS)


def sum_monthly_actions(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum decision counts grouped by application month and ``keys``."""
    return monthly_totals(facts, "application_date", MONTH, keys, "count", ACTIONS)


def application_month() -> Column:
    return F.trunc("application_date", "month").alias(MONTH)
