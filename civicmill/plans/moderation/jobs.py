"""Job entry points for the ``moderation`` table. Each row represents ``count`` decisions, so totals sum that column."""

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.operators.profiling import profile_table
from civicmill.operators.ranking import top_k, top_values
from civicmill.operators.sampling import sample_by_weight
from civicmill.plans.moderation import (
    deliveries,
    mixes,
    models,
    reports,
    trends,
    validation,
)
from civicmill.plans.moderation.facts import (
    ACTIONS,
    DEFAULTS,
    Settings,
    filter_attributed,
)
from civicmill.plans.moderation.publishing import publish_report, publish_suite
from civicmill.plans.outputs import JobOutput
from civicmill.sources.moderation_schema import (
    CATEGORY_LABELS,
    CODE_LABELS,
    KEYWORD_LABELS,
)
from civicmill.sources.scratch import materialize_measured
from civicmill.sources.sinks import sink_csv, sink_table
from civicmill.sources.tables import Inputs, read_moderation, read_table

# Inclusive start and end dates of a pull; None means unbounded.
PullRange = tuple[dt.date | None, dt.date | None]
OVERLAPPING_PULLS = (
    (None, dt.date(2026, 5, 7)),
    (dt.date(2026, 5, 1), dt.date(2026, 5, 13)),
    (dt.date(2026, 5, 10), None),
    (dt.date(2026, 5, 10), None),
)


def moderation_report_suite(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish all ten standard reports and the wide rates table as CSV, and return the reports' rows."""
    return publish_suite(
        read_moderation(spark, data),
        settings,
        JobOutput(spark, output_dir, "moderation_reports"),
    )


def removals_by_platform(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish removals of recently posted content for each large platform, in total and per million users."""
    return _publish(
        "removals_by_platform", read_moderation(spark, data), output_dir, settings
    )


def removals_by_month(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish monthly removals for each large platform, in total and per million users."""
    return _publish(
        "removals_by_month", read_moderation(spark, data), output_dir, settings
    )


def removal_rates_wide(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot monthly removal rates to one column per platform for use in a line chart."""
    return reports.platform_series_wide(read_moderation(spark, data), settings)


def product_removals_by_month(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish monthly product listing removals across all platforms."""
    return _publish(
        "product_removals_by_month", read_moderation(spark, data), output_dir, settings
    )


def automation_breakdown(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish recent decision counts by automation level: full, partial or none."""
    return _publish(
        "automation_breakdown", read_moderation(spark, data), output_dir, settings
    )


def decision_ground_breakdown(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish recent decision counts by decision ground: terms of service or illegal content."""
    return _publish(
        "decision_ground_breakdown", read_moderation(spark, data), output_dir, settings
    )


def source_type_breakdown(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish recent decision counts by source type: platform detection, notices or trusted flaggers."""
    return _publish(
        "source_type_breakdown", read_moderation(spark, data), output_dir, settings
    )


def account_actions_by_type(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish recent terminations and suspensions by account type: business or private."""
    return _publish(
        "account_actions_by_type", read_moderation(spark, data), output_dir, settings
    )


def category_totals(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish recent removal counts by statement category."""
    totals = reports.sum_recent_removals_by_flag(
        read_moderation(spark, data), CATEGORY_LABELS, settings
    )
    return _publish("category_totals", totals, output_dir, settings)


def keyword_totals(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish recent removal counts by keyword. A decision with multiple keywords counts towards each."""
    totals = reports.sum_recent_removals_by_flag(
        read_moderation(spark, data), KEYWORD_LABELS, settings
    )
    return _publish("keyword_totals", totals, output_dir, settings)


def top_keywords(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the top keywords by removal count in the recent period."""
    totals = reports.sum_recent_removals_by_flag(
        read_moderation(spark, data), KEYWORD_LABELS, settings
    )
    return _publish("top_keywords", totals, output_dir, settings)


def moderation_column_profile(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Profile every column and write the profile as CSV. Any Parquet table can be passed as ``moderation``."""
    # The profile has only one row per column; coalesce to a single partition in column order.
    profile = profile_table(read_table(spark, data, "moderation")).coalesce(1)
    export_df = profile.withColumn("sample_values", F.to_json("sample_values"))
    sink_csv(export_df, JobOutput(spark, output_dir, "column_profile").path("profile"))
    return profile


def moderation_top_values(
    spark: SparkSession,
    data: Inputs,
    columns: Sequence[str] = ("platform_name", *CODE_LABELS),
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` values of each given string column by decision count, to help choose filter values."""
    return top_values(read_moderation(spark, data), columns, "count", ACTIONS, k)


def moderation_preview(spark: SparkSession, data: Inputs, k: int = 5) -> DataFrame:
    """Return the top ``k`` rows by decision count."""
    facts = read_moderation(spark, data).select(
        "platform_name", "application_date", "created_at", F.col("count").alias(ACTIONS)
    )
    tiebreakers = [
        F.asc_nulls_last(name)
        for name in ("application_date", "platform_name", "created_at")
    ]
    return top_k(facts, [F.desc_nulls_last(ACTIONS), *tiebreakers], k).select(
        "sort_order", *facts.columns
    )


def moderation_validation(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Split the facts into clean and quarantine tables, and return violations by platform and rule."""
    output = JobOutput(spark, output_dir, "moderation_validation")
    return validation.summarise_violations(
        validation.write_partitioned_by_validity(read_moderation(spark, data), output)
    )


def moderation_load_days(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Overwrite one range of delivery-date partitions in the fact table and return a daily summary of the table."""
    return moderation_range_reload(spark, data, output_dir, [(first_day, last_day)])


def moderation_range_reload(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    pulls: Sequence[PullRange] = OVERLAPPING_PULLS,
) -> DataFrame:
    """Load possibly overlapping date ranges into the fact table in order and return a daily summary of the table."""
    facts = read_moderation(spark, data)
    table_path = JobOutput(spark, output_dir, "moderation_store").path("facts")
    for first_day, last_day in pulls:
        deliveries.overwrite_day_partitions(facts, table_path, first_day, last_day)
    return deliveries.summarise_by_day(
        deliveries.read_stored_facts(spark, table_path, facts.schema)
    )


def moderation_cube(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of totals over platform, month, decision ground and automation level for use in charts."""
    output = JobOutput(spark, output_dir, "moderation_cube")
    return sink_table(
        mixes.compute_cube_totals(read_moderation(spark, data)), output.path("totals")
    )


def moderation_audit_sample(
    spark: SparkSession, data: Inputs, draws: int = 400, seed: int = 42
) -> DataFrame:
    """Sample the same number of decisions per platform for manual review, weighting rows by ``count``."""
    audit_columns = [
        "application_date",
        "created_at",
        "source_type",
        "automated_decision",
        "decision_ground",
    ]
    facts = filter_attributed(read_moderation(spark, data)).select(
        "platform_name", *audit_columns, F.col("count").alias("row_weight")
    )
    sample = sample_by_weight(facts, "platform_name", "row_weight", draws, seed)
    return sample.select("platform_name", "draw_no", *audit_columns, "row_weight")


def platform_category_mix(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each platform's distribution of removals by category with the overall distribution."""
    return mixes.compute_category_mix(read_moderation(spark, data), settings)


def platform_source_outcomes(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare removal, illegal-content and full-automation rates by platform and source type."""
    return mixes.compute_source_outcomes(read_moderation(spark, data), settings)


def platform_top_keywords(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS, k: int = 5
) -> DataFrame:
    """Return the top ``k`` removal keywords per platform and month."""
    return mixes.rank_monthly_keywords(read_moderation(spark, data), settings, k)


def keyword_pairs(spark: SparkSession, data: Inputs) -> DataFrame:
    """Measure how often each pair of keywords co-occurs in a removal."""
    return mixes.compute_keyword_cooccurrence(read_moderation(spark, data))


def platform_automation_trend(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    rolling_months: int = 3,
) -> DataFrame:
    """Compute the monthly trend in each platform's share of fully automated decisions."""
    return trends.compute_automation_trend(
        read_moderation(spark, data), settings, rolling_months
    )


def removal_monthly_change(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a gap-filled monthly removal series per platform, with month-over-month and year-over-year changes."""
    return trends.compute_monthly_change(read_moderation(spark, data), settings)


def removal_forecast(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    months_ahead: int = 3,
) -> DataFrame:
    """Forecast each platform's removals for the next ``months_ahead`` months, assuming constant growth."""
    return trends.forecast_removals(
        read_moderation(spark, data), settings, months_ahead
    )


def daily_removal_spikes(
    spark: SparkSession,
    data: Inputs,
    window_days: int = 28,
    min_active_days: int = 7,
    factor: float = 5,
) -> DataFrame:
    """Detect days on which a platform's removals spiked relative to its baseline."""
    return trends.detect_removal_spikes(
        read_moderation(spark, data), window_days, min_active_days, factor
    )


def time_to_action(spark: SparkSession, data: Inputs) -> DataFrame:
    """Measure how many days content stayed online before it was removed, per platform and source."""
    return trends.compute_removal_delays(read_moderation(spark, data))


def platform_reporting_gaps(
    spark: SparkSession, data: Inputs, min_days: int = 7
) -> DataFrame:
    """Find each platform's reporting gaps so that missing data is not mistaken for a drop in moderation."""
    return trends.find_reporting_gaps(read_moderation(spark, data), min_days)


def platform_clusters(
    spark: SparkSession, data: Inputs, k: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster platforms by their distribution of moderation categories."""
    return models.cluster_platforms(
        models.build_category_profiles(read_moderation(spark, data)), k, seed
    )


def automation_model(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    test_from: dt.date = dt.date(2026, 1, 1),
) -> DataFrame:
    """Train a full-automation classifier on decisions before ``test_from``, save it and score the test set."""
    output = JobOutput(spark, output_dir, "automation_model")
    examples, train_metrics = materialize_measured(
        models.build_automation_examples(
            read_moderation(spark, data),
            held_out=F.col("application_date") >= test_from,
        ),
        rows=F.expr("sum(if(held_out, 0, n_rows))"),
        fully=F.expr("sum(if(held_out, 0, n_fully))"),
    )
    test_examples = examples.filter("held_out").drop("held_out")
    if not train_metrics["rows"]:
        output.report({"training_examples": 0})
        return models.score_automation(None, test_examples)
    models.fit_automation_model(
        examples.filter("NOT held_out")
    ).write().overwrite().save(output.path("model"))
    predictions = models.score_automation(
        PipelineModel.load(output.path("model")), test_examples
    )
    losses = models.evaluate_log_loss(
        predictions, train_metrics["fully"] / train_metrics["rows"]
    )
    output.report({"training_examples": train_metrics["rows"], **losses})
    return predictions


def automation_scores(
    spark: SparkSession,
    data: Inputs,
    output_dir: str,
    score_from: dt.date = dt.date(2026, 1, 1),
) -> DataFrame:
    """Score decisions on or after ``score_from`` with the model that ``automation_model`` saved in ``output_dir``."""
    model = PipelineModel.load(
        JobOutput(spark, output_dir, "automation_model").path("model")
    )
    examples = models.build_automation_examples(
        read_moderation(spark, data), F.col("application_date") >= score_from
    )
    return models.score_automation(model, examples.filter("held_out").drop("held_out"))


def _publish(
    name: str, source: DataFrame, output_dir: str | None, settings: Settings
) -> DataFrame:
    return publish_report(
        name,
        source,
        settings,
        JobOutput(source.sparkSession, output_dir, "moderation_reports"),
    )
