"""Column-level profiling of any table in two full scans."""

import functools
import itertools
from collections.abc import Mapping, Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.functions.columns import quoted, string_array
from civicmill.operators.ranking import top_k_per_group
from civicmill.operators.sets import union_batches
from civicmill.session import run_concurrently

PROFILE_SCHEMA = pa.schema(
    [
        ("column_name", pa.string()),
        ("ordinal", pa.int32()),
        ("data_type", pa.string()),
        ("approx_distinct", pa.int64()),
        ("null_count", pa.int64()),
        ("sample_values", pa.list_(pa.string())),
        ("error", pa.string()),
    ]
)

# Spark disables whole-stage codegen for aggregates with more than 100 fields, and each column needs two.
_COLUMNS_PER_SCAN = 40
# An HLL sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14
# Number of distinct values to shuffle per requested sample value.
_CANDIDATES_PER_SAMPLE = 50
_GROUPABLE_TYPES = (
    "string",
    "boolean",
    "date",
    "timestamp",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "decimal",
)


def describe_schema(df: DataFrame) -> list[dict]:
    """Return the name, ordinal position and data type of each column."""
    return [
        {"column_name": name, "ordinal": ordinal, "data_type": data_type}
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]


def compute_column_stats(df: DataFrame) -> dict[str, dict]:
    """Compute the exact ``null_count`` and the ``approx_distinct`` of each column in a single scan.

    Boolean columns need no sketch: counting the true values gives the exact distinct count and the ``sample_values``.
    """
    agg_exprs = ["count(*)"]
    for name, data_type in df.dtypes:
        value_sql = _to_groupable_sql(name, data_type)
        sketch_sql = f"hll_sketch_agg(if({value_sql} IS NULL, NULL, xxhash64({value_sql})), {_SKETCH_BITS})"
        agg_exprs += [
            f"count({value_sql})",
            (
                f"count_if({value_sql})"
                if data_type == "boolean"
                else f"hll_sketch_estimate({sketch_sql})"
            ),
        ]
    n_rows, *counts = df.selectExpr(*agg_exprs).first()

    stats = {}
    for (name, data_type), n_non_null, n in zip(df.dtypes, counts[::2], counts[1::2]):
        stats[name] = {
            "null_count": n_rows - n_non_null,
            "approx_distinct": min(n, n_non_null),
        }
        if data_type == "boolean":
            distinct_values = ["false"] * (n < n_non_null) + ["true"] * (n > 0)
            stats[name] |= {
                "approx_distinct": len(distinct_values),
                "sample_values": distinct_values,
            }
    return stats


def sample_values(
    df: DataFrame, n: int = 5, distinct_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Return up to ``n`` distinct non-null values per column, as strings. All-null columns are omitted.

    If approximate ``distinct_counts`` are given, candidates are sampled by hash before the
    shuffle, so a high-cardinality column costs no more than a low-cardinality one.
    """
    names, exprs_by_type = df.columns, {}
    for index, (name, data_type) in enumerate(df.dtypes):
        value_sql = _to_groupable_sql(name, data_type)
        fraction = (
            n * _CANDIDATES_PER_SAMPLE / max((distinct_counts or {}).get(name, 0), 1)
        )
        if fraction < 1:
            value_sql = f"if(shiftrightunsigned(xxhash64({value_sql}), 1) <= {int(fraction * (2**63 - 1))}, {value_sql}, NULL)"
        exprs_by_type.setdefault(data_type, []).append(f"{index}, {value_sql}")
    candidates = union_batches(
        *[
            df.selectExpr(f"stack({len(exprs)}, {', '.join(exprs)}) AS (place, value)")
            .dropna()
            .distinct()
            .selectExpr("place", "cast(value AS string) AS value")
            for exprs in exprs_by_type.values()
        ]
    )
    samples = top_k_per_group(candidates, ["place"], ["value"], n)
    samples_by_column = samples.groupBy("place").agg(
        F.sort_array(F.collect_list("value")).alias("sample_values")
    )
    return samples_by_column.select(
        string_array(names)[F.col("place")].alias("column_name"), "sample_values"
    )


def profile_table(df: DataFrame, n_samples: int = 5) -> DataFrame:
    """Return one row per column with its type, approximate distinct count, null count and sample values.

    Columns are profiled in concurrent batches, each reading only its own columns. If a batch fails,
    its columns are retried individually, and any that still fail get an ``error`` instead.
    """
    boolean_columns = [name for name, data_type in df.dtypes if data_type == "boolean"]
    other_columns = [name for name, data_type in df.dtypes if data_type != "boolean"]
    batches = [
        *itertools.batched(other_columns, _COLUMNS_PER_SCAN),
        *itertools.batched(boolean_columns, _COLUMNS_PER_SCAN),
    ]
    results = run_concurrently(
        df.sparkSession,
        *[
            functools.partial(_profile_columns, df, batch, n_samples)
            for batch in batches
        ],
    )
    stats_by_column = {
        name: stats for result in results for name, stats in result.items()
    }
    rows = [
        column | stats_by_column[column["column_name"]]
        for column in describe_schema(df)
    ]
    return df.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, schema=PROFILE_SCHEMA)
    )


def _profile_columns(
    df: DataFrame, names: Sequence[str], n_samples: int
) -> dict[str, dict]:
    try:
        stats = compute_column_stats(df.select(*map(quoted, names)))
        unsampled = {
            name: stats[name]["approx_distinct"]
            for name in names
            if "sample_values" not in stats[name]
        }
        samples = {name: stats[name].get("sample_values", []) for name in names}
        if unsampled:
            samples.update(
                sample_values(
                    df.select(*map(quoted, unsampled)), n_samples, unsampled
                ).collect()
            )
        return {
            name: stats[name] | {"sample_values": samples[name][:n_samples]}
            for name in names
        }
    except (PySparkException, Py4JJavaError) as exc:
        # This raises if the table itself is unreadable, so that the failure is not reported as a column error.
        df.count()
        if len(names) == 1:
            cause = getattr(exc, "java_exception", exc)
            return {
                names[0]: {
                    "data_type": None,
                    "error": str(cause).strip().splitlines()[0],
                }
            }
        return {name: _profile_columns(df, [name], n_samples)[name] for name in names}


def _to_groupable_sql(name: str, data_type: str) -> str:
    """Return a SQL expression for the column in a form that can be hashed and grouped."""
    if data_type == "binary":
        return f"hex({quoted(name)})"
    return (
        quoted(name)
        if data_type.startswith(_GROUPABLE_TYPES)
        else f"cast({quoted(name)} AS string)"
    )
