"""Streaming aggregations over the daily moderation deliveries. Each batch upserts only the rows it changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.plans.moderation import reports
from civicmill.plans.moderation.facts import (
    ACTIONS,
    DEFAULTS,
    MONTH,
    Settings,
    application_month,
    filter_attributed,
    filter_series_period,
    filter_removals,
)
from civicmill.plans.outputs import JobOutput
from civicmill.sources.store import TableStore
from civicmill.sources.tables import Inputs, stream_table
from civicmill.streaming.runner import TriggerConfig, write_stream_to_store


def stream_removals_by_month(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update the stored monthly removal report from new deliveries, however late the decisions, and return it."""
    facts = stream_table(spark, data, "moderation", trigger_config.files_per_batch)
    removals = reports.filter_reported_platforms(
        filter_series_period(filter_removals(facts), settings), settings
    )
    totals = removals.groupBy(application_month(), "platform").agg(
        F.sum("count").alias(ACTIONS), F.max("created_at").alias("last_delivery")
    )
    report = reports.with_user_rate(totals, settings).select(
        MONTH, "platform", ACTIONS, reports.RATE, "last_delivery"
    )
    return _upsert_totals(
        report,
        [MONTH, "platform"],
        JobOutput(spark, output_dir, "stream_removals_by_month"),
        trigger_config,
    )


def stream_weekly_reporting_delay(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    allowed_days: int = 7,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain counts of decisions delivered on time (within ``allowed_days``) and late, per platform and week."""
    facts = filter_attributed(
        stream_table(spark, data, "moderation", trigger_config.files_per_batch)
    ).dropna(subset="application_date")
    delay = F.date_diff("created_at", "application_date")
    totals = facts.groupBy(
        "platform_name", F.trunc("application_date", "week").alias("week_start")
    ).agg(
        F.sum(F.when(delay <= allowed_days, F.col("count")).otherwise(0)).alias(
            "timely_actions"
        ),
        F.sum(F.when(delay > allowed_days, F.col("count")).otherwise(0)).alias(
            "late_actions"
        ),
        F.max(delay).alias("max_delay_days"),
    )
    output = JobOutput(spark, output_dir, "stream_weekly_reporting_delay")
    return _upsert_totals(
        totals, ["platform_name", "week_start"], output, trigger_config
    )


def _upsert_totals(
    totals: DataFrame,
    key_columns: list[str],
    output: JobOutput,
    trigger_config: TriggerConfig,
) -> DataFrame:
    store = TableStore(output.spark, output.folder)
    write_stream_to_store(
        totals,
        store,
        lambda updates, _: {"totals": updates},
        trigger_config,
        output_mode="update",
    )
    return store.current("totals", key_columns, totals.schema)
