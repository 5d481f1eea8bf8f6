"""Incremental date-range loads of the moderation fact table, partitioned by delivery date."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from civicmill.operators.filters import filter_date_range
from civicmill.operators.partitioning import cluster_by
from civicmill.plans.moderation.facts import ACTIONS
from civicmill.sources.filesystem import SharedPath
from civicmill.sources.sinks import write_with_metrics

_DAY_PARTITION_PREFIX = "created_at="


def overwrite_day_partitions(
    facts: DataFrame,
    table_path: str,
    first_day: dt.date | None,
    last_day: dt.date | None,
) -> int:
    """Overwrite partitions ``first_day`` to ``last_day`` (inclusive) from ``facts`` and return the pull number.

    Either bound may be None for an open range. No rows are read from the target, so a failed load is safe to rerun.
    """
    spark = facts.sparkSession
    pull_no = _register_pull(
        spark, table_path, f"{first_day or 'start'}_{last_day or 'end'}"
    )
    existing_days = {
        dt.date.fromisoformat(name.removeprefix(_DAY_PARTITION_PREFIX))
        for name in SharedPath(spark, table_path).child_names()
        if name.startswith(_DAY_PARTITION_PREFIX)
    }

    batch = filter_date_range(
        facts, "created_at", first_day, last_day and last_day + dt.timedelta(days=1)
    )
    batch = cluster_by(batch, "created_at").withColumn("pull_no", F.lit(pull_no))

    def overwrite_partitions(df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("created_at").parquet(table_path)

    _, metrics = write_with_metrics(
        batch, overwrite_partitions, days=F.collect_set("created_at")
    )

    # Dynamic overwrite only replaces partitions present in the batch, so also truncate days deleted from the source.
    for day in existing_days.difference(metrics["days"]):
        if (first_day or day) <= day <= (last_day or day):
            batch.drop("created_at").limit(0).write.mode("overwrite").parquet(
                f"{table_path}/{_DAY_PARTITION_PREFIX}{day}"
            )
    return pull_no


def read_stored_facts(
    spark: SparkSession, table_path: str, facts_schema: StructType
) -> DataFrame:
    """Read the fact table, including the ``pull_no`` that loaded each row."""
    return spark.read.schema(
        StructType([*facts_schema, StructField("pull_no", IntegerType())])
    ).parquet(table_path)


def summarise_by_day(stored_facts: DataFrame) -> DataFrame:
    """Return the pull number, row count and decision count for each daily partition."""
    return stored_facts.groupBy("created_at").agg(
        F.max("pull_no").alias("pull_no"),
        F.count("*").alias("n_rows"),
        F.sum(F.zeroifnull("count")).alias(ACTIONS),
    )


def _register_pull(spark: SparkSession, table_path: str, range_key: str) -> int:
    """Record a pull in the table's log and return its number. A rerun of the latest range reuses its number."""
    log_entries = SharedPath(spark, f"{table_path}/_pulls").child_names()
    if f"{len(log_entries)}_{range_key}" in log_entries:
        return len(log_entries)
    SharedPath(
        spark, f"{table_path}/_pulls/{len(log_entries) + 1}_{range_key}"
    ).write_text("")
    return len(log_entries) + 1
