"""Apply a per-document parser to a table of stored files or pages."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicmill.operators.partitioning import repartition_if_small
from civicmill.session import limit_python_batches

# Documents and their parsed results take several times their raw size in memory as Python objects.
SLICE_BYTES = 1 << 20


def parse_documents(
    documents: DataFrame,
    passthrough_cols: Sequence[str],
    input_cols: Sequence[Column | str],
    parse: Callable[..., dict],
    fields_ddl: str,
) -> DataFrame:
    """Call ``parse`` on each row's ``input_cols``; return ``passthrough_cols``, the ``fields_ddl`` fields and ``error``.

    ``parse`` returns a dict of fields; missing fields are null. If it raises, the exception is recorded in
    ``error`` and the job continues. Payloads are dropped in the stage that reads them, so later shuffles move
    only the extracted fields. Each task parses ``SLICE_BYTES`` at a time, regardless of its input size.
    """
    payload = documents.select(*passthrough_cols, *input_cols)
    payload = payload.toDF(
        *passthrough_cols, *[f"_argument_{i}" for i in range(len(input_cols))]
    )
    parsed_schema = StructType.fromDDL(f"{fields_ddl}, error string")
    parsed_type = pa.struct(to_arrow_schema(parsed_schema))
    n_passthrough = len(passthrough_cols)
    output_cols = [*passthrough_cols, *parsed_schema.names]

    def try_parse(*values) -> dict:
        try:
            return parse(*values)
        except MemoryError:
            raise
        except Exception as exc:
            return {"error": describe_failure(exc)}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            results = map(
                try_parse,
                *(column.to_pylist() for column in batch.columns[n_passthrough:]),
            )
            parsed = pa.array(list(results), parsed_type)
            yield from pa.table(
                [*batch.columns[:n_passthrough], *parsed.flatten()], output_cols
            ).to_batches()

    limit_python_batches(documents.sparkSession)
    return repartition_if_small(payload).mapInArrow(
        parse_batches, StructType([*payload.schema[:n_passthrough], *parsed_schema])
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``SLICE_BYTES``, preserving order. An oversized row gets its own slice."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
            midpoint = batch.num_rows // 2
            yield from slice_batches([batch.slice(0, midpoint), batch.slice(midpoint)])
        else:
            yield batch


def describe_failure(exc: Exception) -> str:
    """Format an exception's type and message for a report."""
    return f"{type(exc).__name__}: {exc}"


def quarantine_failures(
    df: DataFrame,
    source_table: str,
    item: Column,
    reason: Column,
    message: Column | None = None,
) -> DataFrame:
    """Return the rows with a non-null rejection ``reason``, in the quarantine schema shared by all jobs."""
    return df.where(reason.isNotNull()).select(
        F.lit(source_table).alias("source_table"),
        item.cast("string").alias("item"),
        reason.alias("reason"),
        (F.col("error") if message is None else message).alias("message"),
    )


def parse_failures(parsed: DataFrame, source_table: str, item: Column) -> DataFrame:
    """Return quarantine rows for the documents that :func:`parse_documents` failed to parse."""
    return quarantine_failures(
        parsed, source_table, item, F.when(F.col("error").isNotNull(), "malformed")
    )
