"""Reference queries (DuckDB dialect) for the jobs expressible in SQL. Tests validate job output against them."""

BENCHMARK_OVERLAP_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT item_id, width, array_to_string(words[first:first + width - 1], ' ') AS phrase
    FROM items, unnest(generate_series(1, len(words) - width + 1)) AS starts(first)
    WHERE len(words) > 0
), following AS (
    SELECT doc_id, first, list(word) OVER (
        PARTITION BY doc_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM docs)
), phrases AS (
    SELECT doc_id, first, width, array_to_string(words[:width], ' ') AS phrase
    FROM following, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(first, first + width)) AS word_no
        FROM phrases JOIN windows USING (width, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

QUALITY_RULE_VERDICTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, first, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM docs)
    WINDOW text AS (PARTITION BY doc_id ORDER BY first)
), repeats AS (
    SELECT doc_id, count(DISTINCT first + step) AS n
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
        range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT (base_failed OR 2 * n_dup_lines > len(lines) OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words
        OR 10 * n_symbols > n_words OR 2 * len(regexp_extract_all(body, '\p{Lu}')) > word_chars
        OR 2 * len(regexp_extract_all(body, '[0-9]')) > word_chars) AS kept
FROM docs LEFT JOIN repeats USING (doc_id)
"""

_SIMILAR_TEXT_LINKS_CTE = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM docs)
    WINDOW text AS (PARTITION BY doc_id ORDER BY first)
    QUALIFY first = 1 OR lead(word, 2) OVER text IS NOT NULL
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n + b.n - shared)
)"""

SIMILAR_TEXT_LINK_COUNTS_SQL = f"""{_SIMILAR_TEXT_LINKS_CTE}
SELECT doc_id, count(other) AS n_links FROM docs LEFT JOIN links ON one = doc_id AND other <> doc_id GROUP BY doc_id
"""

SIMILAR_TEXT_GROUPS_SQL = f"""{_SIMILAR_TEXT_LINKS_CTE}, reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

EMBEDDING_CLUSTERS_SQL = """
WITH RECURSIVE points AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::HUGEINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), seeds AS (
    SELECT row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1 AS cluster, point FROM points QUALIFY cluster < 8
), centroids(step, cluster, centroid) AS (
    SELECT 0, cluster, point FROM seeds
    UNION ALL
    SELECT step + 1, cluster, list(if(n = 0, previous, (total - (total % n + n) % n) // n) ORDER BY axis)
    FROM (
        SELECT step, cluster, axis, any_value(centroid[axis]) AS previous,
            sum(point[axis]) FILTER (is_nearest) AS total, count(*) FILTER (is_nearest) AS n
        FROM (
            SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1 AS is_nearest
            FROM (
                SELECT *, list_sum([(x[1] - x[2]) * (x[1] - x[2]) FOR x IN list_zip(point, centroid)]) AS distance
                FROM points, centroids)),
            generate_series(1, 64) AS axes(axis)
        GROUP BY step, cluster, axis)
    WHERE step < 10
    GROUP BY step, cluster
), assigned AS (
    SELECT *, list_sum([(x[1] - x[2]) * (x[1] - x[2]) FOR x IN list_zip(point, centroid)]) AS distance
    FROM points, centroids
    WHERE step = 10
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster::INTEGER AS cluster, distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia, (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
"""

# Every run has at least six consecutive matches at a lag equal to its period, so a 6-gram self-join finds them all.
PERIODIC_RUN_REPORT_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), phrases AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER six AS phrase
    FROM words
    WINDOW six AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING)
    QUALIFY count(*) OVER six = 6
), matches AS (
    SELECT doc_id, a.place, b.place - a.place AS gap,
        a.place - row_number() OVER (PARTITION BY doc_id, b.place - a.place ORDER BY a.place) AS streak
    FROM phrases a JOIN phrases b USING (doc_id, phrase)
    WHERE a.place < b.place
), runs AS (
    SELECT doc_id, start, length, min(gap) AS period
    FROM (
        SELECT doc_id, gap, min(place) AS start, count(*) + 5 + gap AS length FROM matches GROUP BY doc_id, gap, streak)
    WHERE length >= greatest(12, 2 * gap)
    GROUP BY doc_id, start, length
), listed AS (
    SELECT doc_id, count(*) AS n,
        string_agg(concat_ws(',', start, length, period) || chr(10), '' ORDER BY start, period) AS lines
    FROM runs GROUP BY doc_id
), longest AS (
    FROM runs QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY length DESC, start, period) = 1
), kept AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS collapsed
    FROM words
    ANTI JOIN (SELECT doc_id, unnest(range(start + period, start + length)) AS place FROM runs) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n, 0) AS n_runs, start, length, period, 1000 * length // period AS exponent_milli,
    sha256(coalesce(lines, '')) AS runs_sha256, sha256(coalesce(collapsed, '')) AS collapsed_sha256,
    coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) - len(string_split(collapsed, ' ')), 0) AS n_dropped
FROM documents LEFT JOIN listed USING (doc_id) LEFT JOIN longest USING (doc_id) LEFT JOIN kept USING (doc_id)
"""
