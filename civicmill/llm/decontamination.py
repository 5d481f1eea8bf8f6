"""Detect benchmark contamination in training documents and remove the affected spans or documents.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. The hashes of all sliding windows
of benchmark words are broadcast. Tasks hash every window of their documents, probe the hash set, and
verify each match by comparing the words, so hash collisions never cause false positives.
"""

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.llm.batches import (
    ALPHANUMERIC,
    HashSet,
    Texts,
    WordSpans,
    chain,
    lengths_to_offsets,
    iter_text_slices,
)
from civicmill.llm.rows import unwrap_row, wrap_row
from civicmill.operators.joins import lookup
from civicmill.operators.sets import union_batches
from civicmill.sources.scratch import materialize

WINDOW_WORDS = 10

_FINDINGS_DDL = "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: array<struct<start: bigint, end: bigint>>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": _SPANS_TYPE,
    }
)
_SEPARATORS_TO_SPACE = bytes(
    value if ALPHANUMERIC[value] else ord(" ") for value in range(256)
)
_VERIFIED_WINDOW_CACHE_SIZE = 1 << 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = 16 << 20,
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Add columns describing each document's overlap with the ``benchmark``.

    An item with fewer than ``window`` words forms a single window, and an item without words has none. The columns are
    ``n_words``, ``n_hit`` (number of words covered by a matching window), ``item_ids`` (distinct, as sorted strings;
    an item with a null id still matches but is not listed), ``spans`` (the UTF-8 byte range of each run of matched
    words) and ``contaminated``.

    Each broadcast covers at most ``max_broadcast_bytes`` of benchmark text, or a single item, and is about five
    times the size of that text. Larger benchmarks are processed in chunks, one broadcast at a time. Only the matches
    are materialized, then joined back to the documents once; this is the only case in which text may be shuffled.
    """
    sc = docs.sparkSession.sparkContext
    chunks = _iter_benchmark_chunks(benchmark, item_col, text_col, max_broadcast_bytes)
    rows = wrap_row(docs, digest=F.sha2(text_col, 256))
    text = F.col("row")[text_col]
    chunk = next(chunks)
    chunk_findings = []
    null_findings = F.lit(None).cast(_FINDINGS_DDL)
    for next_chunk in chunks:
        index = sc.broadcast(_build_window_index(chunk, window))
        # Mark the UDF as nondeterministic so that Spark does not evaluate it again for the filter.
        scanned = rows.select(
            "digest",
            _make_scan_udf(index)
            .asNondeterministic()(text, null_findings)
            .alias("findings"),
        )
        chunk_findings.append(
            materialize(scanned.filter("findings.n_hit > 0").distinct())
        )
        index.destroy()
        chunk = next_chunk
    rows = (
        lookup(rows, _merge_findings(chunk_findings), ["digest"])
        if chunk_findings
        else rows.withColumn("findings", null_findings)
    )
    rows = rows.withColumn(
        "findings",
        _make_scan_udf(sc.broadcast(_build_window_index(chunk, window)))(
            text, "findings"
        ),
    )
    rows = rows.select(
        "row", "findings.*", (F.col("findings.n_hit") > 0).alias("contaminated")
    )
    return unwrap_row(rows, *_FINDINGS_TYPE.names, "contaminated")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_contamination` does not flag as contaminated."""
    return unwrap_row(
        _marked(docs, benchmark, text_col, options).filter(~F.col("contaminated"))
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Return all rows of ``docs`` with the spans found by :func:`find_contamination` removed from their text.

    Everything else is preserved, including null texts and the separators around each span.
    """

    def remove_spans(text: str | None, spans: list[dict]) -> str | None:
        if not spans:
            return text
        data = text.encode()
        boundaries = [
            0,
            *(offset for span in spans for offset in (span["start"], span["end"])),
            None,
        ]
        return b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ).decode()

    def remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    row = F.col("row").withField(
        text_col, F.arrow_udf(remove_spans_batch, "string")(text_col, "spans")
    )
    return unwrap_row(
        _marked(docs, benchmark, text_col, options).withColumn("row", row)
    )


def _marked(
    docs: DataFrame, benchmark: DataFrame, text_col: str, options: dict
) -> DataFrame:
    return find_contamination(
        wrap_row(docs, **{text_col: F.col(text_col)}),
        benchmark,
        text_col=text_col,
        **options,
    )


def _merge_findings(hits: list[DataFrame]) -> DataFrame:
    """Merge the item ids and spans from all chunks by text digest. The final scan fills in the word counts."""
    agg_exprs = [
        f"flatten(collect_list(findings.{name}))" for name in ("item_ids", "spans")
    ]
    merged = F.expr(f"struct(0L, 0L, {', '.join(agg_exprs)})").cast(_FINDINGS_DDL)
    return union_batches(*hits).groupBy("digest").agg(merged.alias("findings"))


def _iter_benchmark_chunks(
    benchmark: DataFrame, item_col: str, text_col: str, max_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Yield benchmark items in size-bounded chunks, fetching one partition at a time. Always yields at least one chunk."""
    items = benchmark.select(F.col(item_col).cast("string"), text_col).filter(
        F.col(text_col) != ""
    )
    chunk, chunk_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        text = text.encode()
        if chunk and chunk_bytes + len(text) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, text))
        chunk_bytes += len(text)
    yield chunk


def _build_window_index(items: list[tuple[str, bytes]], window: int) -> dict:
    """Build an index of the items' windows sorted by hash. Each entry is an item index and a byte range in ``data``."""
    texts = Texts(
        b"".join(text for _, text in items),
        lengths_to_offsets(np.array([len(text) for _, text in items], int)),
    )
    texts = texts.lower()
    words = texts.words(ALPHANUMERIC)
    item_indices = words.owners()
    lengths = np.minimum(words.counts(), window)
    in_bounds = (
        np.arange(len(item_indices)) + lengths[item_indices]
        <= words.bounds[item_indices + 1]
    )
    hashes = np.zeros(len(item_indices), np.uint64)
    ends = np.zeros(len(item_indices), np.int64)
    for length, window_hashes in _window_hashes(texts, words, window):
        first_words = np.flatnonzero(in_bounds & (lengths[item_indices] == length))
        hashes[first_words], ends[first_words] = (
            window_hashes[first_words],
            words.ends[first_words + length - 1],
        )
    order = np.flatnonzero(in_bounds)[np.argsort(hashes[in_bounds])]
    return {
        "hashes": hashes[order],
        "windows": np.column_stack(
            [item_indices[order], words.starts[order], ends[order]]
        ).astype(np.uint32),
        "lengths": set(lengths.tolist()),
        "data": texts.data,
        "ids": [item_id for item_id, _ in items],
    }


def _window_hashes(
    texts: Texts, words: WordSpans, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length up to ``max_length`` with the hashes of the windows starting at each word."""
    hashes = word_hashes = texts.hashes(words.starts, words.ends)
    for length in range(1, max_length + 1):
        yield length, hashes
        hashes = chain(hashes[:-1], word_hashes[length:])


def _make_scan_udf(index: Broadcast) -> Callable[..., Column]:
    """Build a UDF that scans texts against one benchmark chunk and merges in the findings from prior chunks."""

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        scanner = _ContaminationScanner(**index.value)
        for column, prior_findings in batches:
            prior_findings = iter(prior_findings.to_pylist())
            yield pa.array(
                [
                    row
                    for texts in iter_text_slices(column)
                    for row in scanner.scan(texts, prior_findings)
                ],
                _FINDINGS_TYPE,
            )

    return F.arrow_udf(scan, _FINDINGS_DDL)


class _ContaminationScanner:
    def __init__(
        self,
        hashes: np.ndarray,
        windows: np.ndarray,
        lengths: set[int],
        data: bytes,
        ids: list,
    ) -> None:
        self._known = HashSet(hashes)
        self._windows = windows
        self._lengths = lengths
        self._data = data
        self._ids = ids
        self._items_with = functools.lru_cache(_VERIFIED_WINDOW_CACHE_SIZE)(
            self._verify
        )

    def scan(
        self, texts: Texts, prior_findings: Iterator[dict | None]
    ) -> Iterator[tuple]:
        texts = texts.lower()
        words = texts.words(ALPHANUMERIC)
        is_hit, item_ids_by_text = self._hits(texts, words)
        for text_index, findings in zip(range(texts.size), prior_findings):
            word_slice = slice(*words.bounds[text_index : text_index + 2])
            hit_mask = is_hit[word_slice]
            findings = findings or {"item_ids": [], "spans": []}
            if text_index not in item_ids_by_text and not findings["spans"]:
                yield len(hit_mask), 0, [], []
                continue
            starts = words.starts[word_slice] - texts.offsets[text_index]
            ends = words.ends[word_slice] - texts.offsets[text_index]
            for span in findings["spans"]:
                hit_mask[
                    slice(*np.searchsorted(starts, [span["start"], span["end"]]))
                ] = True
            boundaries = np.flatnonzero(np.diff(hit_mask, prepend=False, append=False))
            spans = list(
                zip(
                    starts[boundaries[::2]].tolist(),
                    ends[boundaries[1::2] - 1].tolist(),
                )
            )
            yield len(hit_mask), int(hit_mask.sum()), sorted(
                {*item_ids_by_text.get(text_index, ()), *findings["item_ids"]} - {None}
            ), spans

    def _hits(
        self, texts: Texts, words: WordSpans
    ) -> tuple[np.ndarray, dict[int, set]]:
        """Return a mask of the words covered by a verified window, and the matching item ids keyed by text index."""
        is_hit = np.zeros(len(words.starts), bool)
        item_ids_by_text = {}
        for length, hashes in _window_hashes(
            texts, words, max(self._lengths, default=0)
        ):
            if length not in self._lengths:
                continue
            first_words, hash_indices = self._known.find(hashes)
            text_indices = np.searchsorted(words.bounds, first_words, "right") - 1
            hits = np.column_stack(
                [
                    first_words,
                    hash_indices,
                    text_indices,
                    words.starts[first_words],
                    words.ends[first_words + length - 1],
                ]
            )
            for first_word, hash_index, text_index, start, end in hits[
                first_words + length <= words.bounds[text_indices + 1]
            ].tolist():
                if matched_ids := self._items_with(
                    _normalise_passage(texts.data[start:end]), hash_index
                ):
                    is_hit[first_word : first_word + length] = True
                    item_ids_by_text.setdefault(text_index, set()).update(matched_ids)
        return is_hit, item_ids_by_text

    def _verify(self, window: bytes, place: int) -> set:
        """Return the ids of items containing this exact window, among candidates with the hash at index ``place``."""
        hashes = self._known.hashes
        candidates = self._windows[
            place : np.searchsorted(hashes, hashes[place], "right")
        ].tolist()
        return {
            self._ids[item_index]
            for item_index, start, end in candidates
            if _normalise_passage(self._data[start:end]) == window
        }


def _normalise_passage(passage: bytes) -> bytes:
    return b" ".join(passage.translate(_SEPARATORS_TO_SPACE).split())
