import itertools
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from civicmill.llm import jobs, token_files, tokenizing
from civicmill.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from civicmill.llm.token_files import read_token_files, write_token_files
from civicmill.llm.tokenizing import default_tokenizer
from tests.helpers import read_rows, session_settings, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(0, 32), st.integers(0, 32), st.floats(0, 1)), max_size=6
    ),
    st.floats(0.1, 100),
)
def test_blocks_round_trip_for_any_bit_widths_and_outliers(block_specs, percentile):
    rng = np.random.default_rng(0)
    values = np.zeros((len(block_specs), BLOCK_SIZE), np.uint32)
    for block, (typical_bits, outlier_bits, outlier_fraction) in zip(
        values, block_specs
    ):
        block[:] = rng.integers(
            2
            ** np.where(
                rng.random(BLOCK_SIZE) < outlier_fraction, outlier_bits, typical_bits
            )
        )
        block += np.uint32(rng.integers(2**32 - int(block.max())))
    data, offsets = encode_blocks(values.ravel(), percentile)
    assert np.array_equal(decode_blocks(data, offsets[:-1]), values.ravel())
    assert np.array_equal(decode_blocks(data, offsets[-2:-1]), values[-1:].ravel())


def test_encoded_block_matches_documented_layout():
    values = 1000 + np.arange(BLOCK_SIZE, dtype=np.uint32) % 8
    values[200] += 0x1234 << 3
    packed = sum(pos % 8 << 3 * pos for pos in range(BLOCK_SIZE)).to_bytes(96, "little")
    header = (1000).to_bytes(4, "little") + bytes([3, 1, 2])
    exceptions = bytes([200, 0x34, 0x12])
    assert encode_blocks(values, 90)[0].tobytes() == header + packed + exceptions


def test_sample_round_trips_in_doc_id_order(spark, sample_data, token_ids):
    expected, start = [], 0
    for row in sorted(
        read_rows(sample_data, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(token_ids(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            collect_sorted_tuples(jobs.token_file_export(spark, sample_data))
            == expected
        )


def test_reads_edge_case_rows_across_files_in_full_or_by_token_range(
    spark, tmp_path, monkeypatch, token_ids
):
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", 100)
    monkeypatch.setattr(token_files, "_TOKENS_PER_READ", 50)
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        {"start": F.lit("x"), "file": F.lit("x")}
    )
    assert (
        write_token_files(
            docs, str(tmp_path), default_tokenizer(), 0, file_tokens=300
        ).count()
        > 3
    )
    (tmp_path / "tokens-000000-0000-lost.pfor").write_bytes(
        b"what a lost executor left"
    )

    rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.start for row in rows] == [
        0,
        *itertools.accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None
    )
    assert sorted(
        (str(row.doc_id), np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows
    ) == sorted((str(doc_id), token_ids(text)) for doc_id, text in EDGE_CASE_ROWS)
    range_df = read_token_files(
        spark, str(tmp_path), start=rows[10].start - 1, end=rows[15].start
    )
    assert sorted(range_df.collect(), key=lambda row: row.start) == rows[9:15]


def test_raises_on_existing_export_and_truncated_file(spark, tmp_path):
    docs = documents(spark, [(1, "text")])
    write_token_files(docs, str(tmp_path), default_tokenizer(), 0)
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), default_tokenizer(), 0)
    [file] = tmp_path.glob("*.pfor")
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="cut off"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_returns_empty_manifest(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), default_tokenizer(), 0
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
