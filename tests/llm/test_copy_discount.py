import numpy as np
import pyarrow as pa
import pytest

from civicmill.llm.batches import iter_text_slices
from civicmill.llm.copy_discount import NUM_MINHASHES, fit_duplicate_discount
from civicmill.llm.importance import count_ngrams
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text

UNIQUE_TEXTS = [random_text(i, 200) for i in range(100)]
TEXTS_WITH_FOOTER = [
    f"{random_text(1000 + i, 400)} {random_text(999, 20)}" for i in range(100)
]
NEAR_DUPLICATES = [f"{random_text(2000, 200)} number{i:03d}" for i in range(150)]
CORPUS = [*UNIQUE_TEXTS, *TEXTS_WITH_FOOTER, *NEAR_DUPLICATES]


def compute_weights(discount, texts):
    return np.concatenate(
        [
            discount.weigh(text_slice)
            for text_slice in iter_text_slices(pa.array(texts, pa.string()))
        ]
    )


def test_caps_near_duplicates_at_max_share_and_gives_other_texts_full_weight(spark):
    discount = fit_duplicate_discount(
        documents(spark, [*enumerate(CORPUS)]), max_share=0.02
    )
    weighted_bytes = compute_weights(discount, NEAR_DUPLICATES).sum() * len(
        NEAR_DUPLICATES[0].encode()
    )
    assert weighted_bytes == pytest.approx(
        0.02 * len("".join(CORPUS).encode()), rel=0.05
    )
    assert set(compute_weights(discount, UNIQUE_TEXTS + TEXTS_WITH_FOOTER)) == {1}
    assert len(discount.marks) < NUM_MINHASHES / 0.02


def test_duplicate_group_total_weight_is_at_least_one(spark):
    texts = [text for _, text in EDGE_CASE_ROWS]
    weights = compute_weights(
        fit_duplicate_discount(documents(spark, EDGE_CASE_ROWS), max_share=1e-9), texts
    )
    tokenized_texts = [(text or "").encode().split() for text in texts]
    assert weights.tolist() == pytest.approx(
        [1 / tokenized_texts.count(tokens) for tokens in tokenized_texts]
    )


def test_discounted_counts_are_independent_of_partitioning(spark):
    docs_df = documents(spark, [*enumerate(CORPUS)])
    discount = fit_duplicate_discount(docs_df, max_share=0.02)
    assert np.array_equal(
        count_ngrams(docs_df, discount=discount),
        count_ngrams(docs_df.repartition(7), discount=discount),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_text_applies_no_discount(spark, rows):
    discount = fit_duplicate_discount(documents(spark, rows), max_share=0.02)
    assert compute_weights(discount, [None, "", "one word"]).tolist() == [1, 1, 1]
