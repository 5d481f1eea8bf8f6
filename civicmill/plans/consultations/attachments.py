"""Extract attachment text and reconcile the attachment folder with the file names referenced by responses."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.functions.pdf_text import Reader, available_readers, get_pdf_reader
from civicmill.functions.text import join_text_parts
from civicmill.operators.extraction import (
    describe_failure,
    parse_documents,
    quarantine_failures,
)
from civicmill.operators.joins import lookup
from civicmill.plans.consultations.downloads import UNFINISHED_SUFFIX

Readers = Sequence[str] | Mapping[str, Reader]


def extract_document_text(
    files: DataFrame, readers: Readers = (), keep: Sequence[str] = ("path",)
) -> DataFrame:
    """Return each file's ``status``, ``n_pages`` and ``text``, with the extraction ``method`` or the ``error``.

    ``readers`` is a sequence of reader names or a custom mapping. They are tried in order until one returns
    non-whitespace text. Defaults to the built-in readers, followed by any installed libraries.
    """
    if not isinstance(readers, Mapping):
        readers = {
            name: get_pdf_reader(name) for name in readers or available_readers()
        }
    parsed = parse_documents(
        files,
        keep,
        ["content"],
        partial(_read_pdf, readers=readers),
        "pages array<string>, method string",
    )
    texts = parsed.withColumn(
        "text", F.coalesce(join_text_parts("pages", strip_parts=False), F.lit(""))
    )
    status = (
        F.when(F.col("pages").isNull(), "unreadable")
        .when(F.col("text") == "", "no_text")
        .otherwise("ok")
    )
    return texts.select(
        *keep,
        status.alias("status"),
        F.array_size("pages").alias("n_pages"),
        "text",
        "method",
        "error",
    )


def attach_files(
    responses: DataFrame, texts: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Add ``pdf_text`` by joining on ``pdf_filename``. Unmatched rows get an empty string."""
    pdf_texts = texts.select(
        F.col("path").alias("pdf_filename"), F.col("text").alias("pdf_text")
    )
    return lookup(responses, pdf_texts, ["pdf_filename"], salt_nulls_by=row_key).fillna(
        "", ["pdf_text"]
    )


def attach_files_to_stored(responses: DataFrame, texts: DataFrame) -> DataFrame:
    """Apply :func:`attach_files` to a table that is cheap to scan twice. Rows with no file name skip the shuffle."""
    with_file = attach_files(
        responses.filter("pdf_filename IS NOT NULL"), texts, row_key=()
    )
    return with_file.unionByName(
        responses.filter("pdf_filename IS NULL").withColumn("pdf_text", F.lit(""))
    )


def quarantine_unreadable_files(texts: DataFrame) -> DataFrame:
    """Return quarantine rows for files that no reader could open."""
    return quarantine_failures(
        texts,
        "attachment_files",
        F.col("path"),
        F.when(F.col("status") == "unreadable", F.col("status")),
    )


def reconcile_attachments(files: DataFrame, references: DataFrame) -> DataFrame:
    """Classify each stored or referenced ``file_name`` as missing, linked, unfinished or orphan."""
    stored = files.select(
        F.col("path").alias("file_name"),
        F.length("content").cast("bigint").alias("n_bytes"),
    )
    referenced = (
        references.dropna(subset="file_name")
        .groupBy("file_name")
        .agg(F.count_distinct("feedback_url").alias("n_responses"))
    )
    status = (
        F.when(F.col("n_bytes").isNull(), "missing")
        .when(F.col("n_responses").isNotNull(), "linked")
        .when(F.col("file_name").endswith(UNFINISHED_SUFFIX), "unfinished")
        .otherwise("orphan")
    )
    return stored.join(referenced, "file_name", "full").select(
        "file_name",
        status.alias("status"),
        F.zeroifnull("n_responses").alias("n_responses"),
        "n_bytes",
    )


def _read_pdf(content: bytes | None, readers: Mapping[str, Reader]) -> dict:
    if content is None:
        return {"error": "the file could not be opened"}
    if not content.startswith(b"%PDF-"):
        return {"error": "the file is not a PDF"}
    if not content.rstrip().endswith(b"%%EOF"):
        return {"error": "the file is cut off"}
    result, errors = None, []
    for name, reader in readers.items():
        try:
            result = {"pages": reader(content), "method": name}
        except MemoryError:
            raise
        except Exception as exc:
            errors.append(f"{name}: {describe_failure(exc)}")
            continue
        if any(page and not page.isspace() for page in result["pages"]):
            break
    return result or {"error": "; ".join(errors)}
