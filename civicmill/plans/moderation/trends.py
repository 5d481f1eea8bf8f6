"""Per-platform moderation trends over time.

Facts are first aggregated by platform and day or month. Window partitions are therefore bounded by the
number of calendar periods, even when the data is heavily skewed towards one platform.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmill.operators.filters import filter_in
from civicmill.plans.moderation.facts import (
    ACTIONS,
    DEFAULTS,
    FULLY_AUTOMATED,
    MONTH,
    Settings,
    sum_actions_by,
    application_month,
    filter_attributed,
    filter_series_period,
    sum_monthly_actions,
    filter_removals,
)
from civicmill.sources.moderation_schema import CODE_LABELS
from civicmill.sources.scratch import materialize


def compute_automation_trend(
    facts: DataFrame, settings: Settings = DEFAULTS, rolling_months: int = 3
) -> DataFrame:
    """Compute each platform's share of fully automated decisions per month and over rolling calendar months."""
    valid_facts = filter_in(
        filter_series_period(filter_attributed(facts), settings),
        "automated_decision",
        CODE_LABELS["automated_decision"],
    )
    fully_automated_count = F.when(
        F.col("automated_decision") == FULLY_AUTOMATED, F.col("count")
    ).otherwise(0)
    monthly_totals = valid_facts.groupBy("platform_name", application_month()).agg(
        F.sum("count").alias(ACTIONS),
        F.sum(fully_automated_count).alias("fully_actions"),
    )
    rolling_window = (
        Window.partitionBy("platform_name")
        .orderBy(_month_number(MONTH, settings))
        .rangeBetween(1 - rolling_months, 0)
    )
    return monthly_totals.withColumns(
        {
            "fully_share": F.col("fully_actions") / F.col(ACTIONS),
            "rolling_share": F.sum("fully_actions").over(rolling_window)
            / F.sum(ACTIONS).over(rolling_window),
        }
    )


def compute_monthly_change(
    facts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute removals per platform for every month of the series period, with running totals and relative changes."""
    by_month = F.map_from_entries(F.collect_list(F.struct(MONTH, ACTIONS)))
    platforms = (
        _sum_monthly_removals(facts, settings)
        .groupBy("platform_name")
        .agg(by_month.alias("by_month"))
    )
    calendar = F.sequence(
        F.lit(settings.first_month),
        F.lit(settings.last_month),
        F.expr("INTERVAL 1 MONTH"),
    )
    series = platforms.withColumn(MONTH, F.explode(calendar)).select(
        "platform_name",
        MONTH,
        F.zeroifnull(F.col("by_month")[F.col(MONTH)]).alias(ACTIONS),
    )
    platform_window = Window.partitionBy("platform_name").orderBy(MONTH)

    def relative_change(lag_months: int) -> Column:
        return (
            F.try_divide(
                F.col(ACTIONS), F.lag(ACTIONS, lag_months).over(platform_window)
            )
            - 1
        )

    return series.withColumns(
        {
            "running_total": F.sum(ACTIONS).over(platform_window),
            "month_change": relative_change(1),
            "year_change": relative_change(12),
        }
    )


def forecast_removals(
    facts: DataFrame,
    settings: Settings = DEFAULTS,
    months_ahead: int = 3,
    min_months: int = 6,
) -> DataFrame:
    """Forecast each platform's removals beyond the series period using log-linear least-squares regression."""
    x = _month_number(MONTH, settings)
    y = F.log(ACTIONS)
    fitted = (
        _sum_monthly_removals(facts, settings)
        .groupBy("platform_name")
        .agg(
            F.count("*").cast("int").alias("n_months"),
            F.regr_intercept(y, x).alias("a"),
            F.regr_slope(y, x).alias("b"),
        )
        .filter(F.col("n_months") >= min_months)
    )
    forecast_months = F.array(
        *[
            F.add_months(F.lit(settings.last_month), step + 1)
            for step in range(months_ahead)
        ]
    )
    return fitted.withColumn("forecast_month", F.explode(forecast_months)).select(
        "platform_name",
        "forecast_month",
        "n_months",
        F.exp("b").alias("monthly_factor"),
        F.exp(
            F.col("a") + F.col("b") * _month_number("forecast_month", settings)
        ).alias("forecast_actions"),
    )


def detect_removal_spikes(
    facts: DataFrame, window_days: int = 28, min_active_days: int = 7, factor: float = 5
) -> DataFrame:
    """Find days when a platform's removals exceed ``factor`` times its mean over active days in the preceding window."""
    dated_removals = filter_attributed(filter_removals(facts)).filter(
        F.col("application_date").isNotNull()
    )
    baseline_window = (
        Window.partitionBy("platform_name")
        .orderBy(F.unix_date("application_date"))
        .rangeBetween(-window_days, -1)
    )
    daily_totals = sum_actions_by(
        dated_removals, ["platform_name", "application_date"]
    ).withColumns(
        {
            "baseline_days": F.count("*").over(baseline_window).cast("int"),
            "baseline_total": F.sum(ACTIONS).over(baseline_window),
        }
    )
    # Cross-multiply instead of dividing to avoid rounding errors for days exactly at the threshold.
    above_threshold = (
        F.col(ACTIONS) * F.col("baseline_days") > F.col("baseline_total") * factor
    )
    spikes = daily_totals.filter(
        (F.col("baseline_days") >= min_active_days) & above_threshold
    )
    baseline = F.col("baseline_total") / F.col("baseline_days")
    return spikes.withColumns(
        {"baseline": baseline, "ratio": F.col(ACTIONS) / baseline}
    ).drop("baseline_total")


def find_reporting_gaps(facts: DataFrame, min_days: int = 7) -> DataFrame:
    """Find date ranges with no submissions, between a platform's first submission and the latest of any platform."""
    submissions = materialize(facts.select("platform_name", "created_at").distinct())
    latest_day = submissions.agg(F.max("created_at")).scalar()
    next_submission = F.lead("created_at").over(
        Window.partitionBy("platform_name").orderBy("created_at")
    )
    candidate_gaps = submissions.filter(F.col("platform_name").isNotNull()).select(
        "platform_name",
        F.date_add("created_at", 1).alias("gap_start"),
        F.coalesce(F.date_sub(next_submission, 1), latest_day).alias("gap_end"),
        next_submission.isNull().alias("ongoing"),
    )
    gap_days = F.date_diff("gap_end", "gap_start") + 1
    gaps = candidate_gaps.select(
        "platform_name", "gap_start", "gap_end", gap_days.alias("gap_days"), "ongoing"
    )
    return gaps.filter(F.col("gap_days") >= min_days)


def compute_removal_delays(facts: DataFrame) -> DataFrame:
    """Summarise days from posting to removal per platform and source, with exact quantiles from a weighted histogram."""
    group_cols = ["platform_name", "source_type"]
    valid_removals = filter_removals(facts).filter(
        (F.col("count") > 0) & (F.col("content_date") <= F.col("application_date"))
    )
    histogram = sum_actions_by(
        valid_removals,
        [*group_cols, F.date_diff("application_date", "content_date").alias("delay")],
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum(ACTIONS).over(group_window.orderBy("delay")),
            "total": F.sum(ACTIONS).over(group_window),
        }
    )

    def quantile(decile: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 10 >= F.col("total") * decile, F.col("delay"))
        )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value.cast("double") * F.col(ACTIONS)) / F.sum(ACTIONS)

    return cumulative.groupBy(*group_cols).agg(
        F.sum(ACTIONS).alias(ACTIONS),
        weighted_mean(F.col("delay")).alias("mean_days"),
        quantile(5).alias("median_days"),
        quantile(9).alias("p90_days"),
        weighted_mean(F.col("delay") == 0).alias("same_day_share"),
    )


def _sum_monthly_removals(facts: DataFrame, settings: Settings) -> DataFrame:
    return sum_monthly_actions(
        filter_series_period(filter_attributed(filter_removals(facts)), settings),
        ["platform_name"],
    )


def _month_number(month_col: str, settings: Settings) -> Column:
    return F.months_between(month_col, F.lit(settings.first_month)).cast("int")
