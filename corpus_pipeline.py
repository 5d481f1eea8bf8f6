"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the folder containing the ``labels`` and ``benchmark``
tables. All stages but the last only filter rows, leaving every column unchanged. Null text is treated as empty,
rows with null or duplicate ids are processed as ordinary documents, and empty input produces empty output.
"""

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.llm.batches import configure_arrow_batch_size
from civicmill.llm.decontamination import drop_contaminated
from civicmill.llm.importance import importance_resample
from civicmill.llm.jobs import END_ID, sample_good_texts
from civicmill.llm.packing import chunk_documents, pack_chunks
from civicmill.llm.rows import unwrap_row, wrap_row
from civicmill.llm.simhash import drop_near_duplicates
from civicmill.llm.tokenizing import default_tokenizer
from civicmill.llm.toxicity import fit_toxicity, score_toxicity
from civicmill.sources.filesystem import SharedPath
from civicmill.sources.scratch import resolve_output_folder
from civicmill.sources.tables import fingerprint, read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop predicted toxic rows. No-op without toxic labels."""
    configure_arrow_batch_size(spark)
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return unwrap_row(
        score_toxicity(wrap_row(docs, text=F.col("text")), model).filter(
            "predicted = 0"
        )
    )


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled good. No-op without such labels."""
    configure_arrow_batch_size(spark)
    target_texts = sample_good_texts(docs, read_table(spark, sf_dir, "labels"))
    wrapped_docs = wrap_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    return unwrap_row(
        importance_resample(wrapped_docs, target_texts, discount_copies=True).filter(
            "kept"
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each SimHash group."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1024-token sequence."""
    configure_arrow_batch_size(spark)
    packed_chunks = pack_chunks(
        chunk_documents(docs, default_tokenizer(), END_ID), mix_full=False
    )
    return packed_chunks.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", select_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a Parquet table named after its stage.

    A rerun with the same ``output_dir`` resumes after the last completed stage. Each table stores a lineage stamp
    that extends the stamp of its input, so a stage is recomputed if the inputs or any upstream stage changed.
    Nothing is deleted: a recomputed stage writes to ``<stage>-2``, ``<stage>-3``, and so on.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = resolve_output_folder(spark, output_dir)
    lineage = " ".join(
        fingerprint(spark, sf_dir, table)
        for table in ("documents", "labels", "benchmark")
    )
    for name, stage in STAGES:
        table = _resolve_stage_location(spark, f"{folder}/{name}", lineage)
        marker = SharedPath(spark, f"{table}/_stamp")
        if not marker.exists():
            stage(spark, docs, sf_dir).write.parquet(table)
            marker.create_whole(f"{lineage} {uuid.uuid4().hex}")
        docs = spark.read.parquet(table)
        lineage = marker.read_text()
    return docs


def _resolve_stage_location(spark: SparkSession, base_path: str, lineage: str) -> str:
    """Return the path of the stage's completed output for the input ``lineage``, or else the first unused path."""

    def is_reusable_or_unused(path: str) -> bool:
        marker = SharedPath(spark, f"{path}/_stamp")
        if marker.exists():
            return marker.read_text().rpartition(" ")[0] == lineage
        return not SharedPath(spark, path).exists()

    return next(
        filter(
            is_reusable_or_unused,
            itertools.chain(
                [base_path], (f"{base_path}-{suffix}" for suffix in itertools.count(2))
            ),
        )
    )
