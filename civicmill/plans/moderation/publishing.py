"""Publish the standard reports as CSV, individually or as a suite."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.operators.aggregates import weighted_count
from civicmill.operators.sets import union_batches
from civicmill.plans.moderation import reports
from civicmill.plans.moderation.facts import (
    ACTIONS,
    MONTH,
    Settings,
    filter_recent_period,
    filter_removals,
)
from civicmill.plans.outputs import JobOutput
from civicmill.session import run_concurrently
from civicmill.sources.files import scan_csv
from civicmill.sources.moderation_schema import (
    CATEGORY_LABELS,
    CODE_LABELS,
    KEYWORD_LABELS,
    MODERATION_COLUMNS,
    REMOVAL_FLAGS,
)
from civicmill.sources.scratch import materialize
from civicmill.sources.sinks import sink_csv
from civicmill.sources.tables import require_columns


class Report(NamedTuple):
    """A report definition: output CSV name, builder function and optional row label column."""

    csv_name: str
    build: Callable[[DataFrame, Settings], DataFrame]
    item: str | None = None


_REMOVAL_REPORTS = {
    "removals_by_platform": Report(
        "moderation_actions_by_platform", reports.platform_totals, "platform"
    ),
    "removals_by_month": Report(
        "moderation_actions_timechart_application_date",
        reports.platform_series,
        "platform",
    ),
    "removal_rates_wide": Report("removal_rates_wide", reports.platform_series_wide),
    "product_removals_by_month": Report(
        "product_content_removed_disabled_timechart", reports.product_series
    ),
}
_CODE_REPORTS = {
    "automation_breakdown": Report(
        "automation_decisions", reports.by_automation, "automated_decision"
    ),
    "decision_ground_breakdown": Report(
        "removal_reason_decisions", reports.by_ground, "decision_ground"
    ),
    "source_type_breakdown": Report(
        "source_type_decisions", reports.by_source, "source_type"
    ),
    "account_actions_by_type": Report(
        "account_type_removed_disabled", reports.by_account_type, "account_type"
    ),
}
_FLAG_REPORTS = {
    "category_totals": Report(
        "statement_category_removed_content", reports.by_category, "statement_category"
    ),
    "keyword_totals": Report("keyword_removed_content", reports.by_keyword, "keyword"),
    "top_keywords": Report(
        "top15_keyword_removed_content", reports.leading_keywords, "keyword"
    ),
}
REPORTS = _REMOVAL_REPORTS | _CODE_REPORTS | _FLAG_REPORTS


def publish_report(
    name: str, source: DataFrame, settings: Settings, output: JobOutput
) -> DataFrame:
    """Build one report, write it as CSV preserving row order, and read back the result."""
    table = REPORTS[name].build(source, settings)
    path = output.path(REPORTS[name].csv_name)
    sink_csv(table, path)
    return scan_csv(output.spark, path, table.schema)


def publish_suite(facts: DataFrame, settings: Settings, output: JobOutput) -> DataFrame:
    """Publish all reports from three column-pruned scans of the facts and return the union of the ten ranked ones."""
    require_columns(
        facts, [name for name in MODERATION_COLUMNS if name != "created_at"]
    )

    def publish_group(
        preaggregated: DataFrame, report_names: list[str]
    ) -> dict[str, DataFrame]:
        preaggregated = materialize(preaggregated)
        tables = run_concurrently(
            output.spark,
            *[
                partial(publish_report, name, preaggregated, settings, output)
                for name in report_names
            ],
        )
        return dict(zip(report_names, tables))

    flags = [*CATEGORY_LABELS, *KEYWORD_LABELS]
    report_groups = run_concurrently(
        output.spark,
        lambda: publish_group(
            _preaggregate_removals(facts, settings), list(_REMOVAL_REPORTS)
        ),
        lambda: publish_group(
            _preaggregate_codes(facts, settings), list(_CODE_REPORTS)
        ),
        lambda: publish_group(
            reports.sum_recent_removals_by_flag(facts, flags, settings),
            list(_FLAG_REPORTS),
        ),
    )
    tables = {name: table for group in report_groups for name, table in group.items()}
    return union_batches(
        *[
            _to_suite_rows(name, table)
            for name, table in tables.items()
            if "sort_order" in table.columns
        ]
    )


def _preaggregate_removals(facts: DataFrame, settings: Settings) -> DataFrame:
    """Pre-aggregate removals to a few rows per platform and month without changing the report results.

    Counts are additive, so rows that the reports treat identically can be merged: each date is
    floored to the nearest month start or period boundary.
    """
    application_date = F.col("application_date")
    boundaries = [
        F.when(application_date >= day, day)
        for day in (settings.series_start, settings.series_end)
    ]
    keys = [
        "platform_name",
        F.when(
            F.col("content_date") >= settings.content_since, settings.content_since
        ).alias("content_date"),
        F.greatest(F.trunc(application_date, "month"), *boundaries).alias(
            "application_date"
        ),
        *REMOVAL_FLAGS,
        "content_type_product",
    ]
    return weighted_count(filter_removals(facts), keys, "count", "count")


def _preaggregate_codes(facts: DataFrame, settings: Settings) -> DataFrame:
    """Pre-aggregate recent facts to one row per combination of known codes without changing the breakdowns."""
    keys = [
        F.when(F.col(name).isin(*labels), F.col(name)).alias(name)
        for name, labels in CODE_LABELS.items()
    ]
    totals = weighted_count(
        filter_recent_period(facts, settings), keys, "count", "count"
    )
    return totals.withColumn("application_date", F.lit(settings.recent_start))


def _to_suite_rows(name: str, table: DataFrame) -> DataFrame:
    month_expr = MONTH if MONTH in table.columns else "NULL"
    return table.selectExpr(
        f"'{name}' AS report",
        "sort_order",
        f"string({REPORTS[name].item or 'NULL'}) AS item",
        f"date({month_expr}) AS {MONTH}",
        ACTIONS,
    )
