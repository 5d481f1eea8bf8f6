"""Brute-force reference implementations of the training-data operators, working per document or per bit."""

import hashlib
import math
import re
import string
import struct
from collections import Counter, defaultdict

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list, width: int) -> list[tuple]:
    return (
        [tuple(items[start : start + width]) for start in range(len(items) - width + 1)]
        if width
        else []
    )


def fingerprint(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in windows(tokens, min(len(tokens), 3))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes: set, has_edge) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {}
    for node in nodes:
        merged = frozenset({node}).union(
            *{
                component_by_node[other]
                for other in component_by_node
                if has_edge(node, other)
            }
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def overlap(text: str | None, benchmark_items: list[tuple], width: int = 10) -> dict:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark_items:
        length = min(len(tokenize(item_text)), width)
        item_ngrams = set(windows(tokenize(item_text), length))
        for start, ngram in enumerate(windows(tokens, length)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return {
        "n_words": len(tokens),
        "n_hit": len(matched_positions),
        "item_ids": sorted(map(str, matched_ids - {None})),
    }


def text_metrics(text: str | None) -> dict:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(trigrams := windows(tokens, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def unigram_scores(texts: list[str | None], training: list[str | None]) -> list[dict]:
    def tokenize(text: str | None) -> list:
        return [*words(ascii_lower(text)), None]

    counts = Counter(token for text in training for token in tokenize(text))
    n_train_tokens = counts.total()
    return [
        {
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": n_train_tokens,
            "base_score": sum(
                math.log10(
                    (counts[token] + 0.1) / (n_train_tokens + 0.1 * (len(counts) + 1))
                )
                for token in tokens
            ),
        }
        for tokens in map(tokenize, texts)
    ]


class ContextTree:
    """Textbook sequential context-tree weighting (CTW), which updates one context path per bit."""

    def __init__(self, depth: int, training: list[str | None]) -> None:
        self.depth = depth
        self.nodes = defaultdict(
            lambda: {
                "counts": [0, 0],
                "estimate": 0.0,
                "children": 0.0,
                "weighted": 0.0,
            }
        )
        for text in training:
            self.log10_probability(text, learn=True)

    def log10_probability(self, text: str | None, learn: bool = False) -> float:
        data = b"\xff" * self.depth + ascii_lower(text).encode() + b"\xff"
        log_prob = 0.0
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for bit_index, bit in enumerate(bits):
                log_prob += self._code(
                    data[pos - self.depth : pos], bits[:bit_index], int(bit), learn
                )
        return log_prob / math.log(10)

    def _code(self, context: bytes, bit_prefix: str, bit: int, learn: bool) -> float:
        """Return the change in the root's weighted log probability caused by ``bit``."""
        delta = 0.0
        for context_start in range(self.depth + 1):
            node = self.nodes[context[context_start:], bit_prefix]
            estimate = node["estimate"] + math.log(
                (node["counts"][bit] + 0.5) / (sum(node["counts"]) + 1)
            )
            children = node["children"] + delta
            max_log_prob = max(estimate, children)
            mixture = max_log_prob + math.log(
                (math.exp(estimate - max_log_prob) + math.exp(children - max_log_prob))
                / 2
            )
            weighted = mixture if context_start else estimate
            delta = weighted - node["weighted"]
            if learn:
                node["counts"][bit] += 1
                node.update(estimate=estimate, children=children, weighted=weighted)
        return delta


def periodic_runs(tokens: list, min_words: int = 12) -> list[tuple[int, int, int]]:
    """Return the start, length and period of each periodic run, checking every period at every position."""
    runs = {}
    for period in range(1, len(tokens) // 2 + 1):
        start = 0
        for pos in range(len(tokens) - period + 1):
            if pos + period == len(tokens) or tokens[pos] != tokens[pos + period]:
                if pos + period - start >= max(min_words, 2 * period):
                    runs.setdefault((start, pos + period - start), period)
                start = pos + 1
    return sorted(
        ((*span, period) for span, period in runs.items()),
        key=lambda run: (run[0], run[2]),
    )


def run_report(tokens: list[str]) -> dict:
    runs = periodic_runs(tokens)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    start, length, period = min(
        runs, key=lambda run: (-run[1], run[0], run[2]), default=[None] * 3
    )
    return {
        "n_runs": len(runs),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": period and 1000 * length // period,
        "runs_sha256": sha256("".join("{},{},{}\n".format(*run) for run in runs)),
        "collapsed_sha256": sha256(
            " ".join(
                token
                for pos, token in enumerate(tokens)
                if pos not in dropped_positions
            )
        ),
        "n_dropped": len(dropped_positions),
    }


def clusters(
    rows: list[tuple],
    k: int = 8,
    iterations: int = 10,
    dimensions: int = 64,
    seed: int = 3,
) -> list[dict]:
    """Run k-means (Lloyd's algorithm), computing every point-to-centroid distance in full."""
    points = [
        (vec_id, [math.floor(1024 * value) for value in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == dimensions
        and all(value is not None and abs(value) < 2**53 for value in vector)
    ]
    shuffled_points = sorted(
        points, key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}"), row[1])
    )
    centroids = [point for _, point in shuffled_points[:k]]

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid)), cluster_id)
            for cluster_id, centroid in enumerate(centroids)
        )

    for _ in range(iterations):
        points_by_cluster = defaultdict(list)
        for _, point in points:
            points_by_cluster[find_nearest_centroid(point)[1]].append(point)
        for cluster_id, members in points_by_cluster.items():
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]

    def null_on_overflow(value: int) -> int | None:
        return value if value < 2**63 else None

    assignments = [(vec_id, *find_nearest_centroid(point)) for vec_id, point in points]
    return [
        {
            "vec_id": vec_id,
            "cluster": cluster_id,
            "distance": null_on_overflow(distance),
            "cluster_inertia": null_on_overflow(
                sum(row[1] for row in assignments if row[2] == cluster_id)
            ),
            "inertia": null_on_overflow(sum(row[1] for row in assignments)),
            "centroid_sha256": sha256(",".join(map(str, centroids[cluster_id]))),
        }
        for vec_id, distance, cluster_id in assignments
    ]


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words(ascii_lower(text))
    return frozenset(windows(tokens, min(len(tokens), width)))


def jaccard_groups(
    rows: list[tuple], width: int = 3, threshold_percent: int = 90
) -> list[dict]:
    doc_shingles = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    groups = components(
        {shingle_set for _, shingle_set in doc_shingles if shingle_set},
        lambda a, b: 100 * len(a & b) >= threshold_percent * len(a | b),
    )

    def get_component_id(shingle_set: frozenset) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in doc_shingles
                if other in groups[shingle_set] and doc_id is not None
            ),
            default=None,
        )

    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_set),
            "component_id": get_component_id(shingle_set) if shingle_set else doc_id,
        }
        for doc_id, shingle_set in doc_shingles
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def chained(earlier: int, later: int) -> int:
    return (earlier * 0x9E3779B97F4A7C15 + later) % 2**64


def word_hash(word: bytes) -> int:
    """Compute the hash that identifies a word in the feature-hashing models, in 8-byte chunks."""

    def mix_bits(value: int) -> int:
        for _ in range(2):
            value = chained(value ^ value >> 32, 0)
        return value ^ value >> 29

    first_chunk, *remaining_chunks = (
        int.from_bytes(word[offset : offset + 8], "little")
        for offset in range(0, len(word), 8)
    )
    total = first_chunk + sum(
        mix_bits(chained(8 * index, chunk))
        for index, chunk in enumerate(remaining_chunks, start=1)
    )
    return mix_bits(chained(len(word), total))


def spark_xxhash64(*values: bytes | int | None) -> int:
    """Compute Spark's ``xxhash64`` over bytes and 64-bit integers, as a signed value."""
    state = 42
    for value in (value for value in values if value is not None):
        state = xxhash.xxh64_intdigest(
            struct.pack("<q", value) if isinstance(value, int) else value, state
        )
    return state - 2**64 * (state >= 2**63)
