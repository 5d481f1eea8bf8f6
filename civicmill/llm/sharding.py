"""Balance bytes, tokens and rows across shards using vector bin packing (Panigrahy et al., 2011).

Each group of co-located rows has a load vector. It is assigned to the shard whose residual capacity has the highest
dot product with that vector, which favours shards with spare capacity in the group's dominant dimension.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.llm.rows import unwrap_row, wrap_row
from civicmill.operators.joins import lookup
from civicmill.operators.sequences import number_rows
from civicmill.sources.scratch import materialize, materialize_measured

# A group is heavy if it exceeds this fraction of a shard's capacity in any dimension.
_HEAVY_SHARE = 1 / 256
# Weight of the first dimension in each pass. Every pass reassigns each group in turn.
_PASS_WEIGHTS = (1, 1, 32, 4096)


def measure_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus a separator), ``n_tokens`` (word count) and ``text_hash`` (content hash)."""
    text = F.coalesce(text_col, F.lit(""))
    size = F.octet_length(text).cast("bigint") + 1
    n_words = F.regexp_count(text, F.lit(r"\S+")).cast("bigint")
    return docs.withColumns(
        {"size": size, "n_tokens": n_words, "text_hash": F.xxhash64(text)}
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    load_cols: Sequence[str] = ("size", "n_tokens"),
    group_col: str = "text_hash",
    id_col: str = "doc_id",
    lane_groups: int = 20_000,
) -> DataFrame:
    """Add ``shard`` (0-based), ``slot`` (contiguous 0-based position in the shard) and a ``split`` group flag.

    The ``load_cols`` sums and the row counts are balanced jointly, with priority given to the first load column.
    Null and negative loads count as 0. Rows with the same ``group_col`` value, including null, get consecutive slots
    in one shard regardless of their count. A group is split only if its first load exceeds a shard's capacity:
    first by id, then by row if null or duplicate ids still exceed it. A single row is never split, and empty input
    produces empty output.

    Heavy groups (fewer than 256 per shard and dimension) are assigned first. The rest are hashed into buckets
    (``lane``) of about ``lane_groups`` groups; each bucket is a task that fills its share of the remaining capacity.
    The rows are materialized and sorted, so drop unneeded wide columns beforehand.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    load_exprs = [*[F.greatest(F.col(name), F.lit(0)) for name in load_cols], F.lit(1)]
    load_exprs = {f"load_{i}": expr for i, expr in enumerate(load_exprs)}
    keys = {
        "group": F.xxhash64(group_col),
        "id": F.col(id_col),
        "serial": F.monotonically_increasing_id(),
    }
    rows, totals = materialize_measured(
        wrap_row(df, **keys, split=F.lit(False), **load_exprs),
        **{name: F.sum(name) for name in load_exprs},
    )
    totals = [float(totals[name] or 1) for name in load_exprs]
    # Normalize the loads so that a shard has capacity 1 in every dimension.
    load = F.array(
        *[F.sum(name) / total * n_shards for name, total in zip(load_exprs, totals)]
    ).alias("load")

    # Fewer than n_shards groups can be oversized, which bounds the size of this broadcast.
    is_oversized = (F.sum("load_0") > totals[0] / n_shards * (1 + 1e-9)) & (
        F.count("*") > 1
    )
    for split_col in ("id", "serial"):
        oversized = (
            rows.groupBy("group")
            .agg(is_oversized.alias("oversized"))
            .filter("oversized")
        )
        oversized, metrics = materialize_measured(oversized, groups=F.count("*"))
        if not metrics["groups"]:
            break
        group = F.when(F.col("oversized"), F.xxhash64("group", split_col)).otherwise(
            F.col("group")
        )
        updated_cols = {"group": group, "split": F.coalesce("oversized", "split")}
        rows = (
            rows.join(F.broadcast(oversized), "group", "left")
            .withColumns(updated_cols)
            .drop("oversized")
        )

    groups = materialize(rows.groupBy("group").agg(load))
    assignments = _assign_groups_to_shards(
        groups, n_shards, len(load_exprs), math.ceil(totals[-1] / lane_groups)
    )
    assigned = materialize(
        lookup(rows.select("row", "group", "id", "split"), assignments, ["group"])
    )
    numbered = number_rows(assigned, ["shard", "group", "id"], "number")
    offsets = numbered.groupBy("shard").agg(F.min("number").alias("first"))
    with_slots = numbered.join(F.broadcast(offsets), "shard").withColumn(
        "slot", F.col("number") - F.col("first")
    )
    return unwrap_row(with_slots, "shard", "slot", "split")


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard`` and sorted by ``slot`` within each partition."""
    df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def place(
    loads: np.ndarray, residual: np.ndarray, passes: Sequence[float] = _PASS_WEIGHTS
) -> np.ndarray:
    """Return the shard for each row of ``loads`` using the dot-product heuristic, updating ``residual`` in place.

    The first pass assigns groups in descending order of size. Later passes use a random order, so that shards can
    swap groups with different load profiles.
    """
    assignments = np.full(len(loads), -1, np.int32)
    order = np.argsort(-loads.sum(axis=1), kind="stable").tolist()
    for pass_idx, weight in enumerate(passes):
        weighted_loads = loads * np.r_[weight, np.ones(loads.shape[1] - 1)]
        for group in order:
            load = loads[group]
            if assignments[group] >= 0:
                residual[assignments[group]] += load
            assignments[group] = shard = residual.dot(weighted_loads[group]).argmax()
            residual[shard] -= load
        order = np.random.default_rng(pass_idx).permutation(len(loads)).tolist()
    return assignments


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, n_dims: int, n_buckets: int
) -> DataFrame:
    def to_load_matrix(table: pa.Table) -> np.ndarray:
        return table["load"].combine_chunks().flatten().to_numpy().reshape(-1, n_dims)

    is_heavy = F.array_max("load") > _HEAVY_SHARE
    heavy = groups.filter(is_heavy).toArrow().sort_by("group")
    residual = np.ones((n_shards, n_dims))
    heavy = pa.table(
        {"group": heavy["group"], "shard": place(to_load_matrix(heavy), residual)}
    )
    capacity = np.maximum(residual, 1e-12)
    shares = capacity / capacity.sum(axis=0)

    def assign_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("group")
        loads = to_load_matrix(bucket)
        # Use a different tie-breaking order per bucket; otherwise all buckets would favour the first shards.
        order = (
            np.random.default_rng(abs(bucket["group"][0].as_py()))
            .permutation(n_shards)
            .astype(np.int32)
        )
        return pa.table(
            {
                "group": bucket["group"],
                "shard": order[place(loads, shares[order] * loads.sum(axis=0))],
            }
        )

    light = groups.filter(~is_heavy).withColumn(
        "lane", F.pmod("group", F.lit(n_buckets))
    )
    light = light.groupBy("lane").applyInArrow(assign_bucket, "group bigint, shard int")
    return light.unionByName(groups.sparkSession.createDataFrame(heavy))
