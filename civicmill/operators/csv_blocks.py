"""Parallel parsing of CSV files with multiline quoted fields.

Record boundaries cannot be detected from the middle of a file, because a line may begin inside a quoted field. There
are only two quote states, though: inside and outside. Each block of lines is therefore scanned from both start states
to find its end state for each. A prefix scan over these two bits per block gives every block its actual start state.
The remainder of a record that spans blocks is then moved to the block where it began, so all blocks hold whole records.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from civicmill.functions.delimited import (
    first_record_length,
    has_balanced_quotes,
    record_texts,
)
from civicmill.operators.joins import lookup
from civicmill.sources.scratch import materialize

BLOCK_SIZE = 256 << 10

_BLOCK_KEY = ["path", "start"]


def split_into_blocks(files: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Split the ``content`` of each ``path`` at the first line ending after every ``block_size`` characters."""
    blocks = F.regexp_extract_all(
        "content", F.lit(rf"(?s).{{1,{block_size}}}+[^\n]*+\n?"), 0
    )
    return files.select(
        "path", F.posexplode(blocks).alias("start", "content")
    ).repartition(*_BLOCK_KEY)


def split_records(
    blocks: DataFrame, parse: Callable[[Column], Column] = record_texts
) -> DataFrame:
    """Parse records from line-aligned blocks with the columns ``path``, ``start`` (the sort key) and ``content``.

    Each output row is one chunk of a file. ``records`` is the result of applying ``parse`` to the chunk's complete
    records, and ``first_no`` is the index of the first one, with the header at 0. A file with an unterminated quote
    has ``closed`` set to false and a single chunk with no records. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    text = F.col("text")
    text_outside_quotes = F.concat(F.lit("\n"), text)
    text_inside_quotes = F.concat(F.lit('"'), text)
    # Only the first block can start with a byte-order mark; after a line feed, it is treated as an ordinary character.
    text_outside_quotes = F.when(F.col("start") == 0, text).otherwise(
        text_outside_quotes
    )
    blocks = materialize(
        blocks.select(
            *_BLOCK_KEY,
            F.make_valid_utf8(F.col("content").cast("string")).alias("text"),
        ).withColumns(
            {
                "opens": ~has_balanced_quotes(text_outside_quotes),
                "stays_open": ~has_balanced_quotes(text_inside_quotes),
                "continuation": first_record_length(text_inside_quotes) - 1,
            }
        )
    )
    quote_states = materialize(_compute_quote_states(blocks.drop("text")))
    blocks = lookup(
        blocks.select(*_BLOCK_KEY, "text"), quote_states, _BLOCK_KEY
    ).filter("closed OR start = 0")
    continuation_length = F.expr(
        "if(starts_inside, coalesce(continuation, length(text)), 0)"
    )
    fragments = blocks.withColumn("cut", continuation_length).selectExpr(
        *_BLOCK_KEY,
        "closed",
        "stack(2, record_start, left(text, cut), start, if(closed, substr(text, cut + 1), '\\n')) AS (chunk, text)",
    )
    chunks = fragments.filter("text <> ''").groupBy(
        "path", F.col("chunk").alias("start"), "closed"
    )
    chunks = chunks.agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(start, text))).text, '') AS text"
        )
    )
    chunks = chunks.select(
        *_BLOCK_KEY, "closed", parse(text_outside_quotes).alias("records")
    )
    chunks = materialize(chunks.withColumn("n_records", F.size("records")))
    record_offsets = chunks.select(
        *_BLOCK_KEY,
        F.zeroifnull(F.sum("n_records").over(_preceding_blocks_window())).alias(
            "first_no"
        ),
    )
    return lookup(chunks, materialize(record_offsets), _BLOCK_KEY).drop("start")


def _compute_quote_states(blocks: DataFrame) -> DataFrame:
    """Compute whether each block ``starts_inside`` quotes, and the last preceding block in which a record starts.

    A block either resets the quote state to a fixed value, preserves it, or toggles it. A block's start state is
    therefore the state after the last reset, flipped once for each toggling block since.
    """
    toggle_count = F.zeroifnull(
        F.sum(F.expr("int(opens AND NOT stays_open)")).over(_preceding_blocks_window())
    )
    last_reset = F.last(
        F.expr("if(opens = stays_open, int(opens) + turns, NULL)"), ignorenulls=True
    )
    starts_inside = (
        F.zeroifnull(last_reset.over(_preceding_blocks_window())) + F.col("turns")
    ) % 2 == 1
    quote_states = blocks.withColumn("turns", toggle_count).withColumn(
        "starts_inside", starts_inside
    )
    record_start = F.max(
        F.expr("if(starts_inside AND continuation IS NULL, NULL, start)")
    ).over(_preceding_blocks_window())
    quotes_closed = ~F.max_by(
        F.expr("if(starts_inside, stays_open, opens)"), "start"
    ).over(Window.partitionBy("path"))
    return quote_states.select(
        *_BLOCK_KEY,
        "starts_inside",
        "continuation",
        record_start.alias("record_start"),
        quotes_closed.alias("closed"),
    )


def _preceding_blocks_window() -> WindowSpec:
    return (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
