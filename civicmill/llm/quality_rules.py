"""Heuristic quality rules, run as a short-circuit cascade of Spark expressions.

A document is kept if no rule rejects it, so rule order affects the cost but never which documents are kept.
Each rule is timed on a sample, and the rule with the most rejections per unit of cost runs first.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.llm.rows import unwrap_row, wrap_row
from civicmill.sources.scratch import materialize

# Java's \s matches exactly the ASCII whitespace characters.
_WORD = r"\S+"
_REPEAT_WINDOW = 3
_TIMING_RUNS = 2
_MIN_SECONDS = 1e-3

# Count metrics over a non-null text column.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.regexp_count(text, F.lit(_WORD)),
    "word_chars": lambda text: F.length(
        F.regexp_replace(F.replace(text, F.lit(" ")), r"\s", "")
    ),
    "n_symbols": lambda text: F.regexp_count(text, F.lit("[#*$%&|<>]")),
    "n_capitals": lambda text: F.regexp_count(text, F.lit(r"\p{Lu}")),
    "n_digits": lambda text: F.regexp_count(text, F.lit("[0-9]")),
    "n_lines": lambda text: F.size(_lines(text)),
    "n_dup_lines": lambda text: _let(
        _lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ),
    "n_repeat_words": lambda text: _let(
        F.regexp_extract_all(text, F.lit(_WORD), 0), _count_repeated_words
    ),
}

# A rule takes the metrics by name, plus the text under "text", and returns true to reject. Null does not reject.
Rule = Callable[[Mapping[str, Column]], Column]

RULES: dict[str, Rule] = {
    "too_short": lambda metrics: metrics["n_words"] < 50,
    "repeated_phrases": lambda metrics: 100 * metrics["n_repeat_words"]
    > 50 * metrics["n_words"],
    "repeated_lines": lambda metrics: 100 * metrics["n_dup_lines"]
    > 50 * metrics["n_lines"],
    "odd_word_length": lambda metrics: ~F.try_divide(
        metrics["word_chars"], metrics["n_words"]
    ).between(2, 15),
    "many_symbols": lambda metrics: 100 * metrics["n_symbols"]
    > 10 * metrics["n_words"],
    "mostly_capitals": lambda metrics: 100 * metrics["n_capitals"]
    > 50 * metrics["word_chars"],
    "mostly_digits": lambda metrics: 100 * metrics["n_digits"]
    > 50 * metrics["word_chars"],
}


class RuleStats(NamedTuple):
    """A rule's runtime on the sample and its rejection rate among the rows that reach it."""

    rule: str
    seconds: float
    rejection: float


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
    text_col: str = "text",
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the :data:`MEASURES` named in ``report`` to every row, without a shuffle.

    Evaluation stops at the first rule that rejects a row, and ``rejected_by`` names that rule. If several would reject
    it, the name depends on the profiled order. Reported metrics are computed for all rows and reused by the rules;
    others are computed only for rows that reach a rule that needs them. A null text has no words and is too short.
    """
    rule_order = [
        stats.rule for stats in plan_cascade(docs, rules, report, sample_rows, text_col)
    ]
    df, metrics = _with_measures(docs, report, text_col)
    rejected_by = F.coalesce(
        *[F.when(rules[name](metrics), name) for name in rule_order],
        F.lit(None).cast("string")
    )
    df = df.withColumn("rejected_by", rejected_by).withColumn(
        "kept", F.isnull("rejected_by")
    )
    return unwrap_row(df, *report, "rejected_by", "kept")


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
    text_col: str = "text",
) -> list[RuleStats]:
    """Profile the rules on a random sample of about ``sample_rows`` rows and return their stats in execution order."""
    sampled_texts = docs.select(text_col).sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    sample_df, metrics = _with_measures(
        sampled_texts.hint("rebalance"), report, text_col
    )
    sample_df = materialize(sample_df.drop("row"))
    predicates = {name: rule(metrics) for name, rule in rules.items()}

    def benchmark(predicate: Column) -> float:
        writer = (
            sample_df.select(F.octet_length("text"), predicate)
            .write.format("noop")
            .mode("append")
        )
        timings = []
        for _ in range(_TIMING_RUNS):
            start_time = time.perf_counter()
            writer.save()
            timings.append(time.perf_counter() - start_time)
        return min(timings)

    failed_rules = F.array_compact(
        F.array(*[F.when(predicate, name) for name, predicate in predicates.items()])
    )
    outcome_counts = {
        frozenset(names): count
        for names, count in sample_df.groupBy(failed_rules).count().collect()
    }
    overhead = benchmark(F.lit(False))
    return order_rules(
        {
            name: max(benchmark(predicate) - overhead, _MIN_SECONDS)
            for name, predicate in predicates.items()
        },
        outcome_counts,
    )


def order_rules(
    seconds: Mapping[str, float], outcome_counts: Mapping[frozenset[str], int]
) -> list[RuleStats]:
    """Order rules greedily by rejections per unit of cost, given the row count for each set of rejecting rules.

    Rows rejected by an earlier rule do not count towards later ones. Ties go to the cheaper rule.
    """
    plan = []
    remaining = sorted(seconds, key=seconds.get)
    while remaining:
        n_rejected = {
            name: sum(count for names, count in outcome_counts.items() if name in names)
            for name in remaining
        }
        best = max(remaining, key=lambda name: n_rejected[name] / seconds[name])
        plan.append(
            RuleStats(
                best,
                seconds[best],
                n_rejected[best] / max(sum(outcome_counts.values()), 1),
            )
        )
        outcome_counts = {
            names: count for names, count in outcome_counts.items() if best not in names
        }
        remaining.remove(best)
    return plan


def _with_measures(
    docs: DataFrame, report: Sequence[str], text_col: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the wrapped DataFrame with the reported metrics added, and a mapping of all metrics.

    Reported metrics map to column references, and the rest to expressions.
    """
    metrics = {
        name: metric_fn(F.col("text")).cast("bigint")
        for name, metric_fn in MEASURES.items()
    }
    df = wrap_row(docs, text=F.coalesce(text_col, F.lit(""))).withColumns(
        {name: metrics[name] for name in report}
    )
    return df, metrics | {name: F.col(name) for name in ("text", *report)}


def _lines(text: Column) -> Column:
    """Return the non-blank lines of ``text``."""
    return F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so n-grams are first sorted by hash, with their
    position packed into the low bits. Only n-grams that share a hash are then compared exactly.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [
            words[pos + offset] if offset else words[pos]
            for offset in range(_REPEAT_WINDOW)
        ]

    def resolve_ngram(sort_key: Column) -> Column:
        pos = sort_key.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("phrase"), pos.alias("at")
        )

    last_words = F.slice(words, _REPEAT_WINDOW, F.size(words))
    sort_keys = F.transform(
        last_words, lambda _, pos: F.shiftleft(F.xxhash64(*get_ngram(pos)), 31) + pos
    )
    candidates = F.transform(
        _find_duplicates_by_key(sort_keys, lambda sort_key: F.shiftright(sort_key, 31)),
        resolve_ngram,
    )
    duplicates = _find_duplicates_by_key(
        candidates, lambda candidate: candidate["phrase"]
    )
    covered_positions = F.transform(
        duplicates["at"], lambda pos: F.sequence(pos, pos + (_REPEAT_WINDOW - 1))
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all elements with a duplicate key. Elements with equal keys must be adjacent after sorting."""

    def filter_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: key(x).isin(
                [key(F.get(ordered, i + offset)) for offset in (-1, 1)]
            ),
        )

    return _let(F.sort_array(values), filter_adjacent_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
