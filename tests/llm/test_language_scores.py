import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicmill.llm import context_tree, jobs
from civicmill.llm.context_tree import gram_log_probabilities
from civicmill.llm.language_scores import score_documents
from tests.helpers import assert_same_rows, get_executed_plan, read_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text


@pytest.mark.parametrize(
    "depth, block_bytes, decisions_at_once", [(2, 1 << 20, 8), (4, 200, 1 << 19)]
)
def test_scores_match_sequential_context_tree_weighting(
    spark, monkeypatch, depth, block_bytes, decisions_at_once
):
    monkeypatch.setattr(context_tree, "_DECISIONS_AT_ONCE", decisions_at_once)
    rows = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 1000] + [
        (20 + i, random_text(i, 60)) for i in range(8)
    ]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    ]
    tree = brute_force.ContextTree(depth, training_texts)
    expected = [
        {
            "doc_id": doc_id,
            "held_out": not doc_id or not doc_id % 3,
            "n_bytes": len((text or "").encode()),
        }
        | {"score": tree.log10_probability(text), **baseline}
        for (doc_id, text), baseline in zip(
            rows, brute_force.unigram_scores([text for _, text in rows], training_texts)
        )
    ]
    docs = documents(spark, rows).withColumns(
        {"id": F.lit("x"), "training": F.lit("x"), "score": F.lit("x")}
    )
    result = score_documents(
        docs, F.col("doc_id") % 3 != 0, depth, block_bytes=block_bytes
    )
    assert_same_rows(result.select(*expected[0]), expected)
    assert not re.search(r"hashpartitioning\((for_)?block", get_executed_plan(result))


def test_byte_probabilities_sum_to_one_in_seen_and_unseen_contexts(spark):
    counts = np.random.default_rng(0).poisson(0.2, (3, 256)) * np.array(
        [[1000], [1], [0]]
    )
    ngrams = np.array(
        [[int.from_bytes(context) << 8] for context in (b"abc", b"xbc", b"xyz")]
    ) + np.arange(256)
    model = gram_log_probabilities(
        spark.createDataFrame(pa.table({"gram": ngrams.ravel(), "n": counts.ravel()})),
        3,
    )
    totals = model.groupBy(F.shiftright("gram", 8)).agg(
        F.sum(10 ** F.col("log10_probability"))
    )
    assert [total for _, total in totals.collect()] == pytest.approx([1, 1, 1])


def test_model_fits_sample_and_scores_long_and_garbled_texts(spark, sample_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_data, "documents")]
    held_out_ids = [i for i in range(2000) if zlib.crc32(str(i).encode()) % 10 == 0]
    long_id, garbled_id = held_out_ids[-2:]
    rows += [
        (long_id, rows[4][1] * (3_000_000 // len(rows[4][1]))),
        (garbled_id, rows[4][1][::-1]),
    ]
    training_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    expected = brute_force.unigram_scores([text for _, text in rows], training_texts)

    scores = jobs.language_model_scores(spark, {"documents": documents(spark, rows)})
    result = {row.doc_id: row for row in scores.collect()}
    for (doc_id, _), baseline in zip(rows, expected):
        assert {name: result[doc_id][name] for name in baseline} == pytest.approx(
            baseline
        )
    assert np.median([row.bits_per_byte for row in result.values() if row.held_out]) < 3
    assert result[garbled_id].bits_per_byte > 2 * result[long_id].bits_per_byte


def test_untrained_model_scores_eight_bits_per_byte(spark):
    for row in score_documents(
        documents(spark, EDGE_CASE_ROWS), F.lit(False)
    ).collect():
        assert (row.bits_per_byte, row.base_score, row.n_known) == pytest.approx(
            (8, 0, 0)
        )
        assert row.score == pytest.approx(-(row.n_bytes + 1) * math.log10(256))
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []


def test_counts_word_present_in_every_block_without_window_function(spark):
    rows = [(doc_id, f"the word{doc_id}") for doc_id in range(60)]
    result = score_documents(documents(spark, rows), F.col("doc_id") > 0, block_bytes=1)
    expected = brute_force.unigram_scores(
        [text for _, text in rows], [text for _, text in rows[1:]]
    )
    assert "Window" not in get_executed_plan(result)
    assert_same_rows(result.select(*expected[0]), expected)
