import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicmill.llm import jobs
from civicmill.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    simhash_groups,
)
from tests.helpers import assert_same_rows, read_rows, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text


def test_fingerprints_and_groups_match_brute_force(spark, data_root):
    rows = [
        (100 + row["doc_id"], row["text"])
        for row in read_rows(data_root / "sf0.001", "documents")
    ] + EDGE_CASE_ROWS
    rows += [
        (1000 + extra_words, f"{random_text(9, 600)} {random_text(10, extra_words)}")
        for extra_words in range(0, 90, 3)
    ]
    fingerprints = [(doc_id, brute_force.fingerprint(text)) for doc_id, text in rows]
    groups = brute_force.components(
        {fingerprint for _, fingerprint in fingerprints},
        lambda a, b: (a ^ b).bit_count() <= 2,
    )
    assert max(map(len, groups.values())) > 3
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min(
                (
                    i
                    for i, other in fingerprints
                    if other in groups[fingerprint] and i is not None
                ),
                default=None,
            ),
        }
        for doc_id, fingerprint in fingerprints
    ]
    assert_same_rows(
        jobs.near_duplicate_groups(spark, {"documents": documents(spark, rows)}),
        expected,
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_preserves_connected_components_across_lanes_and_tiles_of_skewed_lane(
    spark, radius
):
    rng = random.Random(radius)
    fingerprints = {0, 2**64 - 1, 2**63}
    for center, cluster_size in [
        (rng.getrandbits(64), 400),
        (0, 30),
        *((rng.getrandbits(64), 4) for _ in range(150)),
    ]:
        for _ in range(cluster_size):
            fingerprints.add(
                center
                ^ sum(
                    1 << bit for bit in rng.sample(range(64), rng.randrange(radius + 3))
                )
            )
    table = pa.table(
        {"fingerprint": np.array([*fingerprints, 0, 0], np.uint64).view(np.int64)}
    )
    edges = find_near_duplicate_edges(
        spark.createDataFrame(table), radius, lane_rows=50, tile_rows=8
    ).collect()
    edges = {frozenset(vertex % 2**64 for vertex in edge) for edge in edges}
    assert brute_force.components(
        fingerprints, lambda a, b: {a, b} in edges
    ) == brute_force.components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= radius
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicates = [(doc_id, random_text(7, 50)) for doc_id in range(500, 800)]
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *duplicates, duplicates[0], (None, random_text(7, 50))]
    )
    deduplicated_df = drop_near_duplicates(
        docs.withColumns({"key": F.lit(1), "fingerprint": F.lit(2), "row": F.lit(3)})
    )
    assert deduplicated_df.columns == ["doc_id", "text", "key", "fingerprint", "row"]
    assert [row[0] for row in collect_sorted_tuples(deduplicated_df)] == [
        -2,
        1,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        10,
        500,
        None,
        None,
    ]


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(documents(spark, [])).collect() == []
