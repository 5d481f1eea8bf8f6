"""Jobs that run each training-data operator on a full table with its production settings.

The input tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic) for a subset of the documents,
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Texts, token ids and centroids are reported as
checksums.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.llm.batches import configure_arrow_batch_size
from civicmill.llm.centroids import (
    assign_clusters,
    summarize_clusters,
    fit_centroids,
    quantize,
)
from civicmill.llm.decontamination import find_contamination
from civicmill.llm.importance import importance_resample
from civicmill.llm.jaccard_join import jaccard_groups
from civicmill.llm.labelled import labelled_texts
from civicmill.llm.language_scores import score_documents
from civicmill.llm.licenses import scan_licenses
from civicmill.llm.packing import chunk_documents, pack_chunks
from civicmill.llm.periodic_runs import MIN_RUN_WORDS, find_periodic_runs
from civicmill.llm.quality_rules import RULES, apply_rules
from civicmill.llm.sharding import assign_shards, measure_documents
from civicmill.llm.simhash import simhash_groups
from civicmill.llm.token_files import read_token_files, write_token_files
from civicmill.llm.tokenizing import default_tokenizer
from civicmill.llm.toxicity import MAX_TRAINING_ROWS, fit_toxicity, score_toxicity
from civicmill.sources.scratch import (
    materialize,
    materialize_measured,
    resolve_output_folder,
)
from civicmill.sources.tables import Inputs, read_table

END_ID = 0
MAX_TARGET_ROWS = 100_000


def quality_selection(
    spark: SparkSession,
    data: Inputs,
    k: int | None = None,
    max_rows: int = MAX_TARGET_ROWS,
) -> DataFrame:
    """Return each document's importance weight and ``kept`` flag, targeting the documents labelled high quality."""
    docs = _read_documents(spark, data)
    target = sample_good_texts(docs, read_table(spark, data, "labels"), max_rows)
    resampled = importance_resample(docs, target, k, discount_copies=True)
    return resampled.select("doc_id", "log_weight", "sampling_key", "kept")


def balanced_shards(spark: SparkSession, data: Inputs, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot. The ``law`` column names the primary balancing metric."""
    docs = measure_documents(_read_documents(spark, data))
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    assignments = assign_shards(
        docs.select("doc_id", "size", "n_tokens", "text_hash", checksum), shards
    )
    assignments = assignments.withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "n_tokens",
        "split",
    )


def license_scan(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return each document's best-matching licence, if any, and all licences detected in it."""
    return scan_licenses(_read_documents(spark, data), within_sentences=True).select(
        "doc_id", "license", "dice", "licenses"
    )


def toxicity_scores(
    spark: SparkSession, data: Inputs, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% ``held_out`` split."""
    docs = _read_documents(spark, data)
    held_out = _is_held_out(5)
    model = fit_toxicity(
        docs, read_table(spark, data, "labels").filter(~held_out), max_rows=max_rows
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash_groups(_read_documents(spark, data))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlap(spark: SparkSession, data: Inputs) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, with a count and checksum of matched items."""
    return find_contamination(
        _read_documents(spark, data), read_table(spark, data, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_rule_verdicts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Report each document's basic metrics, whether it fails the length or repetition rule, and whether it is kept."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    rule_results = apply_rules(_read_documents(spark, data), report=metric_names)
    metrics = {name: F.col(name) for name in metric_names}
    base_failed = RULES["too_short"](metrics) | RULES["repeated_phrases"](metrics)
    return rule_results.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def language_model_scores(spark: SparkSession, data: Inputs) -> DataFrame:
    """Score each document with language models trained on all documents outside the 10% ``held_out`` split."""
    return score_documents(
        _read_documents(spark, data), training=~_is_held_out(10)
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def packed_sequences(
    spark: SparkSession, data: Inputs, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of 1024 tokens and return each chunk's position."""
    chunks = chunk_documents(
        _read_documents(spark, data), tokenizer_file or default_tokenizer(), END_ID
    )
    packed_chunks = pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )
    return packed_chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def token_file_export(
    spark: SparkSession,
    data: Inputs,
    tokenizer_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to ``token_files`` in the output folder, then read it back and summarize each document."""
    token_dir = f"{resolve_output_folder(spark, output_dir)}/token_files"
    write_token_files(
        _read_documents(spark, data),
        token_dir,
        tokenizer_file or default_tokenizer(),
        END_ID,
    )
    return (
        read_token_files(spark, token_dir)
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .drop("token_ids")
    )


def periodic_run_report(
    spark: SparkSession, data: Inputs, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Report each document's periodic run count, longest run, and checksums of all runs and of the collapsed text."""
    docs_with_runs = find_periodic_runs(
        _read_documents(spark, data).select("doc_id", "text"), min_words
    )
    longest_run = F.expr(
        "array_min(transform(runs, run -> struct(-run.length AS shortness, run))).run"
    )
    return docs_with_runs.withColumn("longest", longest_run).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length div longest.period AS exponent_milli",
        r"""sha2(array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), ''), 256)
            AS runs_sha256""",
        r"sha2(trim(regexp_replace(coalesce(collapsed, ''), r'\s{2,}|[\t-\r]', ' ')), 256) AS collapsed_sha256",
        "n_dropped",
    )


def embedding_clusters(
    spark: SparkSession,
    data: Inputs,
    k: int = 8,
    rounds: int = 10,
    dimensions: int = 64,
    seed: int = 3,
) -> DataFrame:
    """Return each valid embedding's cluster and squared distance, with the per-cluster and total inertia."""
    points = quantize(read_table(spark, data, "embeddings"), dimensions).select(
        "vec_id", "point"
    )
    centroids = fit_centroids(points, k, rounds, seed)
    assignments = materialize(assign_clusters(points, centroids).drop("point"))
    total_inertia = F.when(
        F.every(F.isnotnull("cluster_inertia")), F.try_sum("cluster_inertia")
    )
    clusters, metrics = materialize_measured(
        summarize_clusters(assignments), inertia=total_inertia
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    ]
    return assignments.join(F.broadcast(clusters), "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        F.lit(metrics["inertia"]).cast("bigint").alias("inertia"),
        F.get(F.lit(digests).cast("array<string>"), "cluster").alias("centroid_sha256"),
    )


def similar_text_groups(
    spark: SparkSession,
    data: Inputs,
    shingle_words: int = 3,
    threshold: float = 0.9,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's distinct shingle count and the smallest id in its Jaccard similarity component.

    With ``count_links``, also return the number of documents directly linked to it.
    """
    return jaccard_groups(
        _read_documents(spark, data), shingle_words, threshold, count_links=count_links
    )


def sample_good_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TARGET_ROWS
) -> DataFrame:
    """Sample the texts of up to ``max_rows`` documents labelled high quality, as the target for quality selection."""
    return labelled_texts(
        docs, labels.filter(F.col("quality") == 1), "quality", max_rows
    )


def _read_documents(spark: SparkSession, data: Inputs) -> DataFrame:
    configure_arrow_batch_size(spark)
    return read_table(spark, data, "documents")


def _is_held_out(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == 0
