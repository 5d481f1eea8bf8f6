"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import functools
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from civicmill.sources.filesystem import SharedPath
from civicmill.sources.sinks import sink_table, write_with_metrics

_MAX_PROBING_TASKS = 32
_probed_roots: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may fall back on a temporary folder: on a cluster, other machines could not see it.
    For the same reason a cluster's ``file:`` folder is refused unless :func:`require_shared` accepts it.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    on_cluster = not sc.master.startswith("local")
    if configured_dir:
        if not (current_dir or "").startswith(
            SharedPath(spark, configured_dir).qualified() + "/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if on_cluster:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="civicmill-"))
    root = sc.getCheckpointDir()
    if on_cluster and root.startswith("file:") and root not in _probed_roots:
        require_shared_storage(spark, root)
        _probed_roots.add(root)
    return root


def require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Raise unless several tasks can all read a probe file that the driver writes to ``folder``.

    If the path is local to each node, tasks write files that readers cannot see, and stored tables silently lose
    rows. The probe detects this misconfiguration, but may miss a single faulty mount among many.
    """
    probe_path = f"{folder}/probe-{uuid.uuid4().hex}"
    SharedPath(spark, probe_path).write_text("shared")
    n_tasks = min(spark.sparkContext.defaultParallelism, _MAX_PROBING_TASKS)
    probe_df = spark.read.option("ignoreMissingFiles", True).text(probe_path)
    if (
        functools.reduce(lambda acc, df: acc.union(df), [probe_df] * n_tasks).count()
        < n_tasks
    ):
        raise RuntimeError(
            f"executors cannot read {folder}: set spark.checkpoint.dir to shared storage"
        )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch folder."""
    return str(output_dir) if output_dir else scratch_folder(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss, supports column pruning for each reader, and has
    accurate size statistics, which Spark uses to choose broadcast joins.
    """
    return sink_table(df, scratch_folder(df.sparkSession, "stage"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and ordering.

    This is cheaper than :func:`materialize`, but Spark can only estimate the size of the result.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_measured(df: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    return write_with_metrics(df, materialize, **measures)
