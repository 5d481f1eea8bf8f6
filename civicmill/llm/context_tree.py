"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over bytes.

A byte is encoded as eight binary decisions. Each decision, identified by its bit prefix, has a context tree over the
preceding bytes. A node stores the counts of zeros and ones seen in its context, their Krichevsky-Trofimov (KT)
estimate, and a weighted probability: the average of its own estimate and the product of its children's weighted
probabilities. A prediction mixes the estimates at all depths by their posterior weights.

The estimate depends only on counts, not on order, so the trees can be built from a table of *grams*: byte n-grams
(a byte and its preceding context) packed into big-endian integers. The trees are not updated during scoring.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.llm.batches import Texts

DEPTHS = range(2, 7)

# This byte never occurs in UTF-8. It pads the context at the start of a text and marks the end of the text.
_BOUNDARY_BYTE = 0xFF
# Subtrees rooted at this depth are processed independently. There are at most 257 * 255 nodes above them.
_SPLIT_DEPTH = 2
_TOP_NODES = 1 << 8 * _SPLIT_DEPTH
_DECISIONS_AT_ONCE = 1 << 19


class _Nodes(NamedTuple):
    """Nodes at one depth. A key is the context followed by a byte holding a leading 1 and the decision's bit prefix."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray | None


def text_grams(texts: Texts, depth: int) -> np.ndarray:
    """Return the packed n-gram for every byte of each text and for its end-of-text marker."""
    padded = np.insert(
        np.frombuffer(texts.data, np.uint8),
        np.repeat(texts.offsets, depth),
        _BOUNDARY_BYTE,
    )
    grams = (
        np.ndarray(len(padded) - depth, ">u8", padded.tobytes() + bytes(8), strides=1)
        >> 56 - 8 * depth
    )
    ends = texts.offsets[1:] + depth * np.arange(texts.size)
    return np.delete(grams, (ends[:, None] + np.arange(1, depth)).ravel()).view(
        np.int64
    )


def gram_log_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Compute the ``log10_probability`` of each ``gram``'s last byte from a materialized table of training counts ``n``.

    Include a gram with count 0 to score it without training on it. Grams are grouped by their last two context
    bytes, so a task holds at most 256 ** (depth - 1) in memory regardless of corpus size.
    """
    subtrees = counts.withColumn(
        "subtree", F.shiftright("gram", 8).bitwiseAND(_TOP_NODES - 1)
    ).groupBy("subtree")
    subtree_depths = range(depth, _SPLIT_DEPTH - 1, -1)

    def compute_roots(grams: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pa.table(_merge_into_ancestors(nodes, subtree_depths)[0]._asdict())
            for nodes, _ in _iter_binary_decisions(grams)
        )

    top_nodes = (
        subtrees.applyInArrow(
            compute_roots, "keys bigint, zeros double, ones double, log_weighted double"
        )
        .groupBy(F.col("keys").bitwiseAND(_TOP_NODES - 1))
        .sum(*_Nodes._fields[1:])
    )
    top_nodes = _Nodes(*(column.to_numpy() for column in top_nodes.toArrow().columns))
    mixture = np.zeros((2, _TOP_NODES))
    mixture[:, top_nodes.keys] = _merge_into_ancestors(
        top_nodes, range(_SPLIT_DEPTH - 1, -1, -1)
    )[1:]
    mixture = counts.sparkSession.sparkContext.broadcast(mixture)

    def predict(grams: pa.Table) -> pa.Table:
        log_probs = np.zeros(len(grams))
        for nodes, bits in _iter_binary_decisions(grams):
            top_prob_one, residual_weight = mixture.value[
                :, nodes.keys & _TOP_NODES - 1
            ]
            prob_one = (
                top_prob_one
                + residual_weight * _merge_into_ancestors(nodes, subtree_depths)[1]
            )
            log_probs += (
                np.log10(np.where(bits, prob_one, 1 - prob_one))
                .reshape(-1, len(grams))
                .sum(axis=0)
            )
        return pa.table({"gram": grams["gram"], "log10_probability": log_probs})

    return subtrees.applyInArrow(predict, "gram bigint, log10_probability double")


def _iter_binary_decisions(grams: pa.Table) -> Iterator[tuple[_Nodes, np.ndarray]]:
    """Yield the grams' binary decisions and their outcomes, batched by bit position to limit memory use."""
    gram = grams["gram"].to_numpy()
    count = grams["n"].to_numpy()
    for shifts in np.array_split(
        np.arange(8)[:, None], min(8 * len(gram) // _DECISIONS_AT_ONCE + 1, 8)
    ):
        keys = gram & ~0xFF | (0x100 | gram & 0xFF) >> shifts + 1
        bits = gram >> shifts & 1
        yield _Nodes(
            keys.ravel(), (count * (1 - bits)).ravel(), (count * bits).ravel(), None
        ), bits.ravel()


def _merge_into_ancestors(
    nodes: _Nodes, depths: range
) -> tuple[_Nodes, np.ndarray, np.ndarray]:
    """Merge nodes into their ancestors at each of the descending ``depths``.

    Returns the ancestors at the final depth and, for each input node, the mixture probability of a 1 bit over those
    depths and the residual weight for deeper levels.
    """
    ancestors = np.arange(len(nodes.keys))
    prob_one = np.zeros(len(nodes.keys))
    residual_weight = np.ones(len(nodes.keys))
    for depth in depths:
        keys, parents = np.unique(
            nodes.keys & (1 << 8 * depth + 8) - 1, return_inverse=True
        )
        zeros = np.bincount(parents, nodes.zeros)
        ones = np.bincount(parents, nodes.ones)
        log_kt = log_weighted = _kt_log_probability(zeros, ones)
        if nodes.log_weighted is not None:
            log_kt = log_kt - math.log(2)
            log_weighted = np.logaddexp(
                log_kt, np.bincount(parents, nodes.log_weighted) - math.log(2)
            )
        nodes = _Nodes(keys, zeros, ones, log_weighted)
        ancestors = parents[ancestors]
        posterior = np.exp(log_kt - log_weighted)[ancestors]
        estimate = ((ones + 0.5) / (zeros + ones + 1))[ancestors]
        prob_one = posterior * estimate + (1 - posterior) * prob_one
        residual_weight = (1 - posterior) * residual_weight
    return nodes, prob_one, residual_weight


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given counts of zeros and ones."""
    distinct, inverse = np.unique(
        np.stack([zeros + 0.5, ones + 0.5, zeros + ones + 1]), return_inverse=True
    )
    lgamma_zeros, lgamma_ones, lgamma_total = np.fromiter(
        map(math.lgamma, distinct.tolist()), float
    )[inverse]
    return lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)
