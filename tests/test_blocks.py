"""Tests that block-partitioned rows are not reshuffled. All texts are synthetic."""

from pyspark.sql import functions as F

from civicmill.operators import topics
from civicmill.operators.buckets import BLOCK_COL, in_blocks
from tests.helpers import (
    session_settings,
    get_shuffle_row_counts,
    collect_sorted_tuples,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_lookup_on_non_partition_key_shuffles_one_row_per_key_per_block(spark):
    words_df = spark.range(1500).selectExpr(
        "id div 10 AS text", "nullif(id % 13, 0) AS word"
    )
    lookup_df = spark.range(10).selectExpr("id AS word", "id * id AS value")
    with session_settings(spark, NO_BROADCAST), in_blocks(
        spark, "text", 1500, 500
    ) as blocks:
        join_on_word = blocks.repeated_lookup(
            blocks.store(blocks.deal(words_df)), ["word"]
        )
        actual_df = (
            join_on_word(lookup_df)
            .groupBy("text", BLOCK_COL)
            .agg(F.count("*"), F.sum("value"))
            .drop(BLOCK_COL)
        )
        assert max(
            get_shuffle_row_counts(actual_df, "word")
        ) <= 3 * 13 and not get_shuffle_row_counts(actual_df, "text")
    expected_df = (
        words_df.join(lookup_df, "word", "left")
        .groupBy("text")
        .agg(F.count("*"), F.sum("value"))
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition", None) is None


def test_topic_fit_does_not_shuffle_word_level_rows(spark, monkeypatch):
    materialize = topics.materialize
    shuffle_row_counts = []

    def materialize_spy(df):
        if df._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan":
            shuffle_row_counts.extend(get_shuffle_row_counts(df, "text_id"))
        return materialize(df)

    monkeypatch.setattr(topics, "materialize", materialize_spy)
    texts_df = spark.range(200).selectExpr(
        "id", "transform(sequence(0, 29), n -> string(n * (id % 7 + 1) % 41)) AS words"
    )
    with session_settings(spark, NO_BROADCAST):
        assignments_df, _, _ = topics.find_topics(
            texts_df, ["id"], k=2, seed=1, max_iterations=1
        )
    assert (
        assignments_df.filter("topic_no IS NOT NULL").count()
        == max(shuffle_row_counts)
        == 200
    )
