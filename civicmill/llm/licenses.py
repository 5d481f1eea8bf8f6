"""Detect licence texts and notices by the Dice coefficient of their word bigrams, using only Spark SQL.

For bigram sets A and B the coefficient is 2|A & B| / (|A| + |B|). It can reach a threshold t only if both the
smaller set and the intersection are at least t / (2 - t) times the size of the larger set. These bounds prune
nearly all passages and templates before any set intersection is computed.

Notices of different licences share most of their words, so a high coefficient alone does not identify a licence.
A passage must also contain the template's distinguishing bigrams (``marks``): one that separates it from each similar
template of another licence and, for short notices, one for each word of the licence identifier that appears in the
notice, such as the version number.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.llm.license_templates import TEMPLATES
from civicmill.llm.rows import unwrap_row, wrap_row

# Templates are embedded in the query plan as literals, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 8 << 20

_NOTICE_WORDS = 24
_INSERTED_WORDS = 2

# Copyright statements are stripped because the holder's name cannot match any template.
_COPYRIGHT_START = r"copyright +(\(c\)|©|\d{4})"
_COPYRIGHT = (
    rf"(?m){_COPYRIGHT_START}.*?(?=all rights reserved|(licen[cs]ed|released) under|$)"
)
# Match a negated grant up to the end of its clause or the next notice, capped at a plausible licence name length.
_GRANT = r"(licen[cs]ed|released|distributed|published|available)\s+under\b"
_NEGATION = r"n((?<!\wn)(ot|ever|or|o\s+longer)|(?<=cann)ot|[\x27’]t)"
_NEGATED_GRANT_END = (
    rf"[.!?](\s|$)|;|\n\s*\n|\bbut\b|all rights reserved|spdx|{_GRANT}|{_NEGATION}\s"
)
_NEGATED_GRANT = rf"(?is){_NEGATION}\s+((be|been|yet|also)\s+)?{_GRANT}((?!{_NEGATED_GRANT_END}).){{0,100}}"
# All lines, all paragraphs and the full text, deduplicated.
_BLOCKS_SQL = (
    r"array_distinct(concat(split(text, '\n'), split(text, r'\n\s*\n'), array(text)))"
)
_SENTENCE_END = r"(?<=[.!?])[\p{Pe}\p{Pf}\x22\x27]*\s+"
_SENTENCES_SQL = rf"split(text, r'{_SENTENCE_END}|\n\s*\n')"
# The text split at every line or sentence boundary.
_SEGMENTS_SQL = rf"split(text, r'{_SENTENCE_END}|\n')"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    text_col: str = "text",
    within_sentences: bool = False,
) -> DataFrame:
    """Match the passages of each text against (licence, text) ``templates``, without a shuffle.

    Candidate passages are lines, paragraphs, the full text, sentences, and runs of lines and sentences that mostly
    overlap one template. With ``within_sentences``, each template is also aligned with the text at every shared
    bigram, using a window of the template's length or up to two words more. If its best window reaches ``threshold``,
    that window counts as a passage even if it is only a small part of a sentence, and is reported in normalised form.

    Matching ignores case, punctuation, comment markers, copyright statements, the spelling of "licence", and negated
    grants such as "not licensed under ...". Adds these columns:

    - ``license_matches``: each template's best block and best non-block ``passage``, with ``license`` and ``dice``.
      A passage matches only its highest-scoring template, and only if the score reaches ``threshold``. A sentence,
      run or window that is only a fragment of another licence's match is excluded.
    - ``license`` and ``dice``: the best match, or null. Ties are broken by longer template, then by name.
    - ``licenses``: the distinct licences of all matches, sorted.

    Null texts and passages of fewer than two words never match. Long texts are not truncated, and empty input
    produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARACTERS} characters of templates at a time"
        )
    template_index, vocabulary = _template_constants_sql(docs.sparkSession, templates)
    # Slightly below the exact bound, so that rounding error never prunes a match.
    min_ratio = f"{threshold / (2 - threshold) * (1 - 1e-9)}D"
    candidates = f"""if(
        size(filter(own, bigram -> bigram IN ({vocabulary}))) > {min_ratio} * size(own),
        filter(near, t -> size(t.bigrams) BETWEEN {min_ratio} * size(own) AND size(own) / {min_ratio} AND {_marked("own")}),
        NULL)"""
    match = """named_struct(
        'minus_dice', -2D * size(shared) / (size(own) + size(t.bigrams)), 'minus_size', -size(t.bigrams),
        'license', t.license, 'passage', passage, 'shared', shared, 'words', words, 'template', t.number)"""
    best_match = f"array_min(transform({candidates}, t -> {_let_sql(match, shared='array_intersect(own, t.bigrams)')}))"
    best_match = _let_sql(
        best_match,
        tokens=_words("passage"),
        own=_distinct_bigrams_sql("tokens"),
        words=_spaced("tokens"),
    )

    def match_passages_sql(passages: str) -> str:
        return _let_sql(
            "array_compact(transform(near, t -> array_min(filter(reaching, m -> m.template = t.number))))",
            reaching=f"filter(transform({passages}, passage -> {best_match}), found -> -found.minus_dice >= {threshold}D)",
        )

    excerpts = ", ".join(
        [
            _SENTENCES_SQL,
            _matching_runs_sql(min_ratio),
            *([_windows(threshold)] if within_sentences else []),
        ]
    )
    matches = _let_sql(
        f"concat(of_blocks, {_standalone_matches_sql('of_excerpts', 'concat(of_blocks, of_excerpts)')})",
        blocks=_BLOCKS_SQL,
        of_blocks=match_passages_sql("blocks"),
        of_excerpts=match_passages_sql(f"array_except(concat({excerpts}), blocks)"),
    )
    # Prefilter templates: one can match a passage only if enough of its bigrams occur in the text. Stripping a
    # copyright statement from a passage introduces at most two bigrams that are not in the text.
    matches = _let_sql(
        f"if(size(near) = 0, array(), {matches})",
        all_tokens=_words("text", keep_copyright=True),
        known=f"filter({_distinct_bigrams_sql('all_tokens')}, bigram -> bigram IN ({vocabulary}))",
        statements=f"regexp_count(lower(text), r'{_COPYRIGHT_START}')",
        near=f"""filter({template_index}, t -> size(known) + 2 * statements > {min_ratio} * size(t.bigrams)
            AND size(array_intersect(known, t.bigrams)) + 2 * statements > {min_ratio} * size(t.bigrams)
            AND (statements > 0 OR {_marked("known")}))""",
    )

    text = F.regexp_replace(F.coalesce(text_col, F.lit("")), _NEGATED_GRANT, "not\n\n")
    df = wrap_row(docs, text=text).withColumn("matches", F.expr(matches))
    output_exprs = {
        "license": "array_min(matches).license",
        "dice": "-array_min(matches).minus_dice",
        "licenses": "array_sort(array_distinct(matches.license))",
        "license_matches": "transform(matches, m -> struct(m.license, -m.minus_dice AS dice, m.passage))",
    }
    return unwrap_row(
        df.withColumns({name: F.expr(sql) for name, sql in output_exprs.items()}),
        *output_exprs,
    )


def _matching_runs_sql(min_ratio: str) -> str:
    """Build SQL for runs of ``text`` segments that have at least half of their bigrams in one template of ``near``.

    Includes both contiguous runs and runs that bridge gaps with as many non-template bigrams as a match can tolerate.
    A single-segment run must contain all of the template's bigrams, since a wrapped sentence may break before the
    licence name.
    """
    spans = f"""flatten(transform(array(0, size(t.bigrams) * (1 / {min_ratio} - 1)), widest -> zip_with(
        filter(hits, (hit, i) -> coalesce(get(gaps, i - 1) > widest, true)),
        filter(hits, (hit, i) -> coalesce(get(gaps, i) > widest, true)),
        (head, tail) -> if(tail > head OR size(array_except(t.bigrams, grams[head])) = 0,
            array_join({_array_slice_sql("pieces", "head", "tail")}, '\\n'), NULL))))"""
    spans = _let_sql(
        f"array_compact({spans})",
        hits="filter(possible, i -> 2 * size(array_intersect(grams[i], t.bigrams)) >= size(grams[i]))",
        gaps=f"""transform(slice(hits, 2, size(hits)), (hit, before) ->
            size(array_except(flatten({_array_slice_sql("grams", "hits[before] + 1", "hit - 1")}), t.bigrams)))""",
    )
    return _let_sql(
        f"flatten(transform(near, t -> {spans}))",
        pieces=_SEGMENTS_SQL,
        grams=f"transform(pieces, piece -> {_let_sql(_distinct_bigrams_sql('tokens'), tokens=_words('piece'))})",
        wanted="array_distinct(flatten(near.bigrams))",
        possible="""filter(sequence(0, size(pieces) - 1), i ->
            2 * size(filter(grams[i], bigram -> array_contains(wanted, bigram))) >= greatest(size(grams[i]), 1))""",
    )


def _windows(threshold: float) -> str:
    """Build SQL for the best word window per template of ``near``, in ``text`` with and without copyright lines."""
    scored_window = _let_sql(
        f"""if({_marked("own")}, named_struct(
            'minus_dice', -2D * size(array_intersect(own, t.bigrams)) / (size(own) + size(t.bigrams)),
            'head', head, 'tail', tail), NULL)""",
        head="greatest(start, 0)",
        tail="least(start + size(t.sequence) + inserted, size(pairs))",
        own=f"array_distinct({_array_slice_sql('pairs', 'head', 'tail - 1')})",
    )
    starts = """array_distinct(transform(filter(places, i -> array_contains(t.bigrams, pairs[i])),
        i -> i + 1 - int(array_position(t.sequence, pairs[i]))))"""
    scored_window = f"array_min(transform(sequence(0, {_INSERTED_WORDS}), inserted -> {scored_window}))"
    return _let_sql(
        f"transform(close_enough, w -> array_join({_array_slice_sql('reading', 'w.head', 'w.tail')}, ' '))",
        reading=f"if(statements > 0, concat(all_tokens, {_words('text')}), all_tokens)",
        pairs=_bigram_hashes_sql("reading"),
        places="""array_compact(transform(pairs, (pair, i) ->
            if(array_contains(known, pair) OR statements > 0, i, NULL)))""",
        closest=f"transform(near, t -> array_min(transform({starts}, start -> {scored_window})))",
        close_enough=f"filter(closest, w -> -w.minus_dice >= {threshold}D)",
    )


def _marked(bigrams: str) -> str:
    """Build a SQL predicate that checks ``bigrams`` overlaps every distinguishing bigram set of template ``t``."""
    return f"forall(t.marks, mark -> arrays_overlap(mark, {bigrams}))"


def _array_slice_sql(array: str, first: str, last: str) -> str:
    """Build SQL for elements ``first`` to ``last`` inclusive. Inside a lambda, ``slice`` would copy the whole array."""
    return f"if({first} > {last}, array(), transform(sequence({first}, {last}), place -> {array}[place]))"


def _standalone_matches_sql(matches: str, other_matches: str) -> str:
    """Build SQL that drops ``matches`` subsumed by another licence's match, such as BSD-2-Clause within BSD-3-Clause.

    A long passage in ``other_matches`` may contain two licences, so a match is kept if it lies outside a closer match
    within that passage.
    """
    return _let_sql(
        f"""filter({matches}, m -> NOT exists(others, o ->
            o.license != m.license AND size(o.shared) > size(m.shared) AND contains(o.words, m.words)
            AND 2 * size(array_intersect(o.shared, m.shared)) > size(m.shared)
            AND NOT exists(others, c ->
                c.license = o.license AND c.minus_size = o.minus_size AND c.minus_dice <= o.minus_dice
                AND contains(o.words, c.words) AND contains(replace(o.words, c.words, '  '), m.words))))""",
        others=other_matches,
    )


def _let_sql(body: str, **bindings: str) -> str:
    """Build a SQL let-expression for ``body``. Each binding is evaluated once and may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _words(text: str, keep_copyright: bool = False) -> str:
    """Build SQL that normalises ``text`` and splits it into words."""
    normalized = (
        f"lower({text})"
        if keep_copyright
        else f"regexp_replace(lower({text}), r'{_COPYRIGHT}', '')"
    )
    return rf"regexp_extract_all(replace({normalized}, 'licenc', 'licens'), r'[\p{{L}}\p{{N}}]+', 0)"


def _spaced(words: str) -> str:
    """Build SQL that joins and pads ``words`` with spaces, so that substring searches match only whole words."""
    return f"concat(' ', array_join({words}, ' '), ' ')"


def _bigram_hashes_sql(words: str) -> str:
    """Build SQL that hashes each bigram of the array named ``words``, preserving order."""
    return f"transform(slice({words}, 2, size({words})), (word, before) -> xxhash64({words}[before], word))"


def _distinct_bigrams_sql(words: str) -> str:
    return f"array_distinct({_bigram_hashes_sql(words)})"


def _template_constants_sql(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[str, str]:
    """Build SQL constants for the template index (bigrams and distinguishing sets) and the bigram vocabulary."""
    templates_col = F.from_json(
        F.lit(json.dumps(templates)), "array<array<string>>"
    ).alias("templates")
    parse_sql = (
        f"struct(pair[0], {_words('pair[0]')}, tokens, {_bigram_hashes_sql('tokens')})"
    )
    parse_sql = _let_sql(parse_sql, tokens=_words("pair[1]"))
    [parsed] = (
        spark.range(1)
        .select(templates_col)
        .selectExpr(f"transform(templates, pair -> {parse_sql})")
        .first()
    )
    bigram_sets = [(name, frozenset(sequence)) for name, *_, sequence in parsed]
    index = []
    for template_id, (name, name_words, words, sequence) in enumerate(parsed):
        markers = {
            frozenset(sequence) - other
            for other_name, other in bigram_sets
            if other_name != name
        }
        for word in name_words if len(words) <= _NOTICE_WORDS else ():
            markers.add(
                frozenset(
                    bigram
                    for bigram, *word_pair in zip(sequence, words, words[1:])
                    if word in word_pair
                )
            )
        markers = sorted(
            sorted(marker)
            for marker in markers
            if marker and not any(other and other < marker for other in markers)
        )
        bigrams = sorted(set(sequence))
        index.append(
            {
                "number": template_id,
                "license": name,
                "sequence": sequence,
                "bigrams": bigrams,
                "marks": markers,
            }
        )
    fields = "number int, license string, sequence array<bigint>, bigrams array<bigint>, marks array<array<bigint>>"
    vocabulary = (
        ", ".join(
            f"{bigram}L"
            for bigram in sorted(set().union(*(hashes for _, hashes in bigram_sets)))
        )
        or "NULL"
    )
    index = json.dumps(index).replace("'", r"\u0027")
    return f"from_json(r'{index}', 'array<struct<{fields}>>')", vocabulary
