"""Job entry points for the ``debate_files`` input, which may be a table, a folder of XML files or a single file."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.functions.text import words
from civicmill.operators import topics
from civicmill.plans.debates import corpus, records, speakers, wording
from civicmill.plans.debates.corpus import CSV_HEADERS, UrnNumbering
from civicmill.plans.debates.records import SPEECH_FIELDS, SPEECH_KEY, read_speeches
from civicmill.plans.members import lists
from civicmill.plans.outputs import JobOutput
from civicmill.session import run_concurrently
from civicmill.sources.scratch import materialize
from civicmill.sources.sinks import sink_table
from civicmill.sources.store import TableStore
from civicmill.sources.tables import Inputs, read_table


def debate_file_audit(spark: SparkSession, data: Inputs) -> DataFrame:
    """Report each file's parse status, declared charset and speech count."""
    decoded = records.read_files(spark, data, with_text=False)
    return decoded.select(
        "path",
        "status",
        "charset",
        "damaged",
        F.array_size("speeches").alias("speeches"),
    )


def debate_speeches(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return every speech in the valid files with its speaker and text."""
    return read_speeches(spark, data).select(*SPEECH_KEY, *SPEECH_FIELDS)


def debate_corpus(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    numbering: UrnNumbering = UrnNumbering(),
    pdfs: bool = False,
    csv_file: str | None = None,
) -> DataFrame:
    """Assign each speech a URN, export the corpus as CSV and as one document per speech, and report skipped files.

    Each run writes its documents to a new folder, recorded in the manifest, to isolate them from earlier runs.
    The CSV is written as a folder of part files, or as the single file ``csv_file`` in the job's output folder.
    """
    output = JobOutput(spark, output_dir, "debate_corpus")
    decoded = materialize(records.read_files(spark, data))
    numbered = materialize(
        corpus.number_speeches(records.extract_interventions(decoded), numbering)
    )
    export = corpus.export_pdfs if pdfs else corpus.export_texts
    folder = output.new_folder("pdfs" if pdfs else "documents")
    run_concurrently(
        spark,
        lambda: output.report_counts(
            export(numbered, output, folder), failed_documents=F.isnotnull("error")
        ),
        lambda: corpus.export_csv(numbered, output, csv_file),
        lambda: output.report_skipped(records.quarantine_skipped_files(decoded)),
    )
    return numbered.select(*CSV_HEADERS)


def debate_speech_documents(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    numbering: UrnNumbering = UrnNumbering(),
) -> DataFrame:
    """Write each speech to a text file named by its URN and return the manifest."""
    output = JobOutput(spark, output_dir, "debate_corpus")
    numbered = _read_numbered_speeches(spark, data, numbering)
    manifest = corpus.export_texts(
        numbered, output, output.path("documents"), with_documents=True
    )
    return manifest.selectExpr(
        "urn",
        "file_name",
        "document",
        "bigint(octet_length(document)) AS n_bytes",
        "error",
    )


def debate_speech_pdfs(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    numbering: UrnNumbering = UrnNumbering(),
) -> DataFrame:
    """Render each speech as an A4 PDF with a bold heading, named by its URN, and return the manifest."""
    output = JobOutput(spark, output_dir, "debate_corpus")
    manifest = corpus.export_pdfs(
        _read_numbered_speeches(spark, data, numbering), output, output.path("pdfs")
    )
    return manifest.select("urn", "file_name", "n_pages", "n_bytes", "error")


def debate_corpus_append(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    numbering: UrnNumbering = UrnNumbering(),
    loads_until: Sequence[dt.date | None] = (dt.date(2025, 1, 1), None, None),
) -> DataFrame:
    """Load new files into the stored corpus incrementally, preserving existing URNs, and return the corpus.

    Each entry in ``loads_until`` runs one load of the files modified before that date, or of all files if None.
    """
    store = TableStore(spark, JobOutput(spark, output_dir, "debate_store").folder)
    files = read_table(spark, data, "debate_files")
    for cutoff_date in loads_until:
        corpus.append_new_files(
            store,
            files.filter(F.col("modified_at") < cutoff_date) if cutoff_date else files,
            numbering,
        )
    return store.rows("speeches").select("urn", "load_no", *SPEECH_KEY, "mepid", "text")


def debate_overview(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count the speeches, words, speakers, groups and languages in each debate."""
    return speakers.summarise_debates(read_speeches(spark, data))


def speaker_activity(spark: SparkSession, data: Inputs) -> DataFrame:
    """Summarise each member's speeches: count, length, date range and language."""
    return speakers.summarise_speaker_activity(read_speeches(spark, data))


def group_speaking_share(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute each political group's share of the monthly word count."""
    return speakers.compute_monthly_group_shares(read_speeches(spark, data))


def approx_speech_length(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate the median and upper quantiles of speech length per group and language."""
    return speakers.estimate_length_quantiles(read_speeches(spark, data))


def speeches_with_affiliation(
    spark: SparkSession, data: Inputs, numbering: UrnNumbering = UrnNumbering()
) -> DataFrame:
    """Enrich each speech with its speaker's country, group and party as of the debate date."""
    speeches = read_speeches(spark, data, with_text=False).select(
        *SPEECH_KEY, "mepid", "debate_date"
    )
    members = lists.read_members(spark, data)
    return speakers.with_affiliation(
        corpus.number_speeches(materialize(speeches), numbering), members
    )


def speaker_centrality(
    spark: SparkSession, data: Inputs, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score members by how often others speak directly after them, giving central speakers more weight."""
    return speakers.compute_centrality(
        records.read_files(spark, data, with_text=False), iterations, damping
    )


def debate_subject_search(
    spark: SparkSession,
    data: Inputs,
    terms: Sequence[str] = wording.POLICY_TERMS,
    numbering: UrnNumbering = UrnNumbering(),
) -> DataFrame:
    """Find the speeches containing each term, with the context around its first occurrence."""
    term_matches = wording.with_term_matches(read_speeches(spark, data), terms).select(
        *SPEECH_KEY, "matches"
    )
    return corpus.number_speeches(materialize(term_matches), numbering).select(
        "urn", F.inline("matches")
    )


def group_distinctive_words(
    spark: SparkSession,
    data: Inputs,
    language: str = "EN",
    min_uses: int = 5,
    k: int = 20,
) -> DataFrame:
    """List the words that each political group uses far more often than the other groups."""
    return wording.find_distinctive_words(
        read_speeches(spark, data), language, min_uses, k
    )


def approx_frequent_phrases(
    spark: SparkSession,
    data: Inputs,
    min_share: float = 0.001,
    max_error: float = 0.0002,
) -> DataFrame:
    """Estimate the most frequent bigrams in each language."""
    return wording.find_frequent_phrases(
        read_speeches(spark, data), min_share, max_error
    )


def debate_topics(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    k: int = 20,
    seed: int = 42,
    max_iterations: int = topics.MAX_ITERATIONS,
) -> DataFrame:
    """Fit up to ``k`` topics per language and store their top words.

    Returns each speech's topic distribution and dominant topic.
    """
    tokenized = read_speeches(spark, data).select(
        *SPEECH_KEY, "lg", words("text").alias("words")
    )
    speeches, topic_words, fit_summary = topics.find_topics(
        tokenized, SPEECH_KEY, k, seed, max_iterations=max_iterations
    )
    output = JobOutput(spark, output_dir, "debate_topics")
    sink_table(topic_words, output.path("topics"))
    output.report(fit_summary._asdict())
    return speeches


def _read_numbered_speeches(
    spark: SparkSession, data: Inputs, numbering: UrnNumbering
) -> DataFrame:
    return corpus.number_speeches(materialize(read_speeches(spark, data)), numbering)
