"""Weighted random sampling, deterministic for a given seed and input regardless of row order or partitioning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmill.operators.joins import lookup
from civicmill.sources.scratch import materialize


def sample_by_weight(
    df: DataFrame,
    group: str,
    weight_col: str,
    n_draws: int,
    seed: int,
    buckets: int = 4096,
) -> DataFrame:
    """Sample ``n_draws`` rows per group with replacement, in proportion to the positive integer ``weight_col``.

    Each group's rows are hashed into buckets, and each draw is a random offset into the group's
    cumulative weight. The first pass sums the weight per bucket to assign draws to buckets. The
    second pass sorts only the selected buckets, which avoids sorting an entire group.
    """
    bucketed = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(buckets))
    )
    bucket_weights = bucketed.groupBy(group, "_bucket").agg(
        F.sum(weight_col).alias("_length")
    )
    bucket_draws = materialize(
        _assign_draws_to_buckets(bucket_weights, group, n_draws, seed)
    )

    selected_bucket_rows = lookup(
        bucketed, bucket_draws.select(group, "_bucket"), [group, "_bucket"], "left_semi"
    )
    candidates = selected_bucket_rows.groupBy("_bucket", *df.columns).agg(
        F.sum(weight_col).alias("_length")
    )
    bucket_window = Window.partitionBy(group, "_bucket").orderBy(*df.columns)
    row_ranges = candidates.withColumn(
        "_end", F.sum("_length").over(bucket_window)
    ).join(bucket_draws, [group, "_bucket"])
    sampled = row_ranges.select(
        "*",
        F.inline(
            F.expr("filter(_draws, d -> d._depth BETWEEN _end - _length AND _end - 1)")
        ),
    )
    return sampled.select("draw_no", *df.columns)


def _assign_draws_to_buckets(
    bucket_weights: DataFrame, group: str, n_draws: int, seed: int
) -> DataFrame:
    """Return each selected bucket with its ``_draws`` and their offsets within the bucket."""
    group_window = Window.partitionBy(group)
    bucket_ranges = bucket_weights.withColumns(
        {
            "_start": F.sum("_length").over(group_window.orderBy("_bucket"))
            - F.col("_length"),
            "_total": F.sum("_length").over(group_window),
        }
    )
    # draw_no 0 is a sentinel for the start of a bucket. Each group's first bucket also generates the group's draws.
    points = bucket_ranges.withColumn(
        "draw_no", F.explode(F.expr(f"sequence(0, if(_start = 0, {n_draws}, 0))"))
    )
    points = points.withColumn(
        "_point",
        F.expr(
            f"if(draw_no = 0, _start, pmod(xxhash64({seed}, {group}, draw_no), _total))"
        ),
    )
    containing_bucket = F.max(
        F.expr("if(draw_no = 0, struct(_start, _bucket), NULL)")
    ).over(group_window.orderBy("_point"))
    return (
        points.withColumn("_in", containing_bucket)
        .filter("draw_no > 0")
        .groupBy(group, "_in._bucket")
        .agg(
            F.expr(
                "collect_list(struct(draw_no, _point - _in._start AS _depth)) AS _draws"
            )
        )
    )
