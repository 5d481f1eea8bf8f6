"""Helpers for building small test tables and comparing results."""

import contextlib
import csv
import math
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from civicmill.sources.tables import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are filled with nulls."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLES[table_name].items()
            }
        ),
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each input table to ``folder`` as a Parquet file and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


class Inbox:
    """A landing directory that simulates incremental file arrival."""

    def __init__(self, folder):
        self.folder, self.n_files = folder, 0
        for table_name in TABLES:
            (folder / f"{table_name}.parquet").mkdir(parents=True)

    def deliver(self, table_name, *rows):
        self.n_files += 1
        path = self.folder / f"{table_name}.parquet/{self.n_files}.parquet"
        pq.write_table(make_arrow_table(table_name, list(rows)), path)
        # Backdate each file's modification time to one year before the previous file's.
        os.utime(path, (0, 1_700_000_000 - self.n_files * 31_536_000))


def read_rows(folder: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def assert_same_rows(df: DataFrame, expected: list[dict]) -> None:
    """Assert that ``df`` has the expected rows in any order, comparing only the columns in ``df``."""
    assert_same_values(df.columns, collect_dicts(df), expected)


def assert_same_values(
    columns: list[str], actual: list[dict], expected: list[dict]
) -> None:
    """Assert that two lists of rows match on ``columns``, in any order. Floats are compared with a tolerance."""

    def select_and_sort(rows: list[dict]) -> list[list]:
        values = [[row[name] for name in columns] for row in rows]
        return sorted(
            values,
            key=lambda row: [
                repr(value) for value in row if not isinstance(value, float)
            ],
        )

    actual = select_and_sort(actual)
    expected = select_and_sort(expected)
    for actual_row, expected_row in zip(actual, expected):
        normalized_row = [
            (
                expected_value
                if isinstance(value, float)
                and isinstance(expected_value, float)
                and math.isclose(value, expected_value, abs_tol=1e-12)
                else value
            )
            for value, expected_value in zip(actual_row, expected_row)
        ]
        assert normalized_row == expected_row
    assert len(actual) == len(expected)


def read_csv_parts(folder: Path) -> list[list[list[str]]]:
    """Read the records of each part file in a CSV directory, in file name order."""
    csv.field_size_limit(1 << 30)
    parts = []
    for path in sorted(folder.glob("part-*")):
        with path.open(encoding="utf-8-sig", newline="") as part_file:
            parts.append(list(csv.reader(part_file)))
    return parts


def read_csv_rows(folder: Path) -> list[dict]:
    """Read the rows of a CSV directory in order, as dicts keyed by each part file's header."""
    return [
        dict(zip(header, record, strict=True))
        for header, *records in read_csv_parts(folder)
        for record in records
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df: DataFrame, column: str) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle whose output includes ``column``."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def collect_row_counts(node) -> list[int]:
        if node.nodeName().endswith("QueryStage"):
            return collect_row_counts(node.plan())
        child_counts = [
            count
            for child in to_list(node.children())
            for count in collect_row_counts(child)
        ]
        if node.nodeName() == "Exchange" and column in [
            field.name() for field in to_list(node.output())
        ]:
            return [
                *child_counts,
                node.metrics().apply("shuffleRecordsWritten").value(),
            ]
        return child_counts

    df.collect()
    return collect_row_counts(df._jdf.queryExecution().executedPlan().executedPlan())


@contextlib.contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def stop(*_arguments, **_keywords):
    """Raise ``InterruptedError``. Patch this over any step to simulate a job failure at that point."""
    raise InterruptedError("stopped on purpose")
