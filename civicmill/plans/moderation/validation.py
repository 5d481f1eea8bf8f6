"""Validate moderation rows against the source's data quality rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.functions.columns import count_flags
from civicmill.plans.moderation.facts import ACTIONS
from civicmill.plans.outputs import JobOutput
from civicmill.session import default_settings
from civicmill.sources.moderation_schema import (
    CATEGORY_LABELS,
    CODE_LABELS,
    KEYWORD_LABELS,
    MODERATION_COLUMNS,
)
from civicmill.sources.sinks import write_with_metrics
from civicmill.sources.tables import require_types

MAX_KEYWORDS = 2

# Spark sorts all rows by partition value, spilling to disk, unless a task may open more writers than there are values.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def rule_violations() -> dict[str, Column]:
    """Map each rule name to a non-null boolean column that is true when a row violates the rule."""
    invalid_code_flags = [
        ~F.col(code_col).isin(*labels) for code_col, labels in CODE_LABELS.items()
    ]
    return {
        "count": F.expr("(`count` >= 1) IS NOT TRUE"),
        "platform": F.expr("(platform_name <> '') IS NOT TRUE"),
        "dates": F.expr("(content_date <= application_date) IS NOT TRUE"),
        "category": count_flags(CATEGORY_LABELS) != 1,
        "keywords": count_flags(KEYWORD_LABELS) > MAX_KEYWORDS,
        # The lambda also keeps a filter on these rules out of the scan's generated method, which
        # with all 82 columns would grow too long for the JVM to compile.
        "code": F.exists(
            F.array(*invalid_code_flags), lambda is_invalid: is_invalid
        ).eqNullSafe(True),
    }


def write_partitioned_by_validity(facts: DataFrame, output: JobOutput) -> DataFrame:
    """Write each row with its ``broken_rules`` to partition ``verdict=clean`` or ``verdict=quarantine`` in one scan."""
    require_types(facts, MODERATION_COLUMNS)
    broken_rules = F.array_compact(
        F.array(
            *[
                F.when(is_violated, rule)
                for rule, is_violated in rule_violations().items()
            ]
        )
    )
    is_clean = F.size("broken_rules") == 0
    validated = facts.withColumn("broken_rules", broken_rules)
    validated = validated.withColumn(
        "verdict", F.when(is_clean, "clean").otherwise("quarantine")
    )

    def write(df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        with default_settings(df.sparkSession, _UNSORTED_WRITE_CONF):
            writer.partitionBy("verdict").parquet(output.path("rows"))

    counts = {
        "total": F.count("*"),
        "clean": F.count_if(is_clean),
        "quarantined": F.count_if(~is_clean),
    }
    output.report(write_with_metrics(validated, write, **counts)[1])
    return output.spark.read.schema(validated.schema).parquet(output.path("rows"))


def summarise_violations(validated: DataFrame) -> DataFrame:
    """Count rows and decisions per platform and violated rule; rows with no violations count under 'valid'."""
    violations = validated.select(
        "platform_name", F.explode_outer("broken_rules").alias("rule"), "count"
    )
    return violations.groupBy(
        "platform_name", F.coalesce("rule", F.lit("valid")).alias("rule")
    ).agg(F.count("*").alias("n_rows"), F.sum(F.zeroifnull("count")).alias(ACTIONS))
