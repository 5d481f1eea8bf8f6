"""Tests for debate job outputs and for the approximate and ML-based jobs. All speeches are synthetic."""

import itertools
import random
from collections import Counter
from pathlib import Path

import pytest

from civicmill.functions.pdf_pages import LINE_LENGTH, LINES_PER_PAGE
from civicmill.operators import sequences
from civicmill.plans.debates import corpus, jobs
from civicmill.plans.debates.corpus import CSV_HEADERS, UrnNumbering
from civicmill.sources.filesystem import SharedPath
from tests.brute_force import debates as expected
from tests.brute_force.common import group_rows
from tests.brute_force.typeset import extract_typeset_pages
from tests.builders import debate_file, speech
from tests.helpers import (
    read_csv_rows,
    get_executed_plan,
    collect_dicts,
    session_settings,
    stop,
    collect_sorted_tuples,
    write_tables,
)

HEADER = b"\xef\xbb\xbfURN,ep_agenda_item,debate_date,PP,LG,MEPID,First_Name,Last_Name,SPEAKER_TYPE,Text\r\n"


def test_corpus_exports_csv_and_documents(spark, any_data, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        jobs.debate_corpus(spark, any_data, str(tmp_path))
    output_dir = tmp_path / "debate_corpus"
    speeches = expected.debate_speech_documents(any_data)

    assert {
        part.read_bytes()[: len(HEADER)]
        for part in (output_dir / "speeches").glob("part-*")
    } == {HEADER}
    assert read_csv_rows(output_dir / "speeches") == [
        {header: row[name] for name, header in CSV_HEADERS.items()} for row in speeches
    ]
    documents = {
        path.name: path.read_bytes().decode()
        for path in output_dir.glob("documents-1/*")
    }
    assert documents == {row["file_name"]: row["document"] for row in speeches}
    expected_skipped = {
        row["path"]: row["status"]
        for row in expected.debate_file_audit(any_data)
        if row["status"] not in ("ok", "ignored")
    }
    assert {
        row["item"]: row["reason"]
        for row in read_csv_rows(output_dir / "skipped")
        if row["message"]
    } == expected_skipped


def test_corpus_accepts_folder_or_file_and_overwrites_on_rerun(spark, tmp_path):
    (tmp_path / "xml").mkdir()
    for name in ("a2.xml", "a10.xml"):
        (tmp_path / "xml" / name).write_bytes(
            debate_file(name, speech(name), speech())["content"]
        )

    def build_corpus(location):
        corpus_df = jobs.debate_corpus(
            spark,
            {"debate_files": str(location)},
            str(tmp_path),
            UrnNumbering("DSA", "220704", 9),
        )
        return {(row.urn, row.text) for row in corpus_df.collect()}

    urns = [f"deb-DSA-220704-{number}" for number in range(9, 13)]
    assert build_corpus(tmp_path / "xml") == set(
        zip(urns, ["a10.xml", "", "a2.xml", ""])
    )
    assert build_corpus(tmp_path / "xml/a2.xml") == set(zip(urns, ["a2.xml", ""]))
    assert [
        row["URN"] for row in read_csv_rows(tmp_path / "debate_corpus/speeches")
    ] == urns[:2]
    manifest = spark.read.parquet(
        str(tmp_path / "debate_corpus/documents_manifest")
    ).collect()
    [documents_dir] = {Path(row.folder) for row in manifest}
    expected_names = {f"{urn}.txt" for urn in urns[:2]}
    assert (
        {path.name for path in documents_dir.iterdir()}
        == {row.file_name for row in manifest}
        == expected_names
    )
    assert (documents_dir / f"{urns[0]}.txt").read_text().endswith("a2.xml")


def test_folder_input_matches_table_input_with_empty_and_hidden_files(spark, tmp_path):
    files = [
        debate_file(name, speech(name))
        for name in ("a.xml", "_x.xml", ".x.xml", "_old/b.xml")
    ]
    files.append(debate_file("empty.xml", content=b""))
    (tmp_path / "xml/_old").mkdir(parents=True)
    for file in files:
        (tmp_path / "xml" / file["path"]).write_bytes(file["content"])
    table_input = write_tables(tmp_path, debate_files=files)
    folder_input = {"debate_files": str(tmp_path / "xml")}
    assert collect_sorted_tuples(
        jobs.debate_file_audit(spark, folder_input)
    ) == collect_sorted_tuples(jobs.debate_file_audit(spark, table_input))

    (tmp_path / "xml/gone.xml").symlink_to(tmp_path / "nowhere")
    corpus_df = jobs.debate_corpus(spark, folder_input, str(tmp_path)).select(
        "urn", "text"
    )
    assert collect_sorted_tuples(corpus_df) == [
        (row["urn"], row["text"]) for row in expected.debate_corpus(table_input)
    ]
    skipped = {
        row["item"]: row["reason"]
        for row in read_csv_rows(tmp_path / "debate_corpus/skipped")
    }
    assert skipped == {"empty.xml": "blank", "gone.xml": "unreadable"}


def test_numbering_does_not_sort_or_materialize_text(spark, sample_data, monkeypatch):
    materialized_columns = []
    for module, name in ((sequences, "checkpoint"), (corpus, "materialize")):
        original_fn = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda df, original_fn=original_fn: materialized_columns.append(df.columns)
            or original_fn(df),
        )
    numbered_df = corpus.number_speeches(
        jobs.debate_speeches(spark, sample_data), UrnNumbering()
    )
    assert len(materialized_columns) == 2 and not any(
        "text" in columns for columns in materialized_columns
    )
    assert "Sort" not in get_executed_plan(numbered_df)


def test_pdfs_contain_full_text_with_bold_heading(spark, any_data, tmp_path):
    manifest = {
        row.urn: row
        for row in jobs.debate_speech_pdfs(spark, any_data, str(tmp_path)).collect()
    }
    speeches = expected.debate_speech_documents(any_data)
    assert len(manifest) == len(speeches)
    for row in speeches:
        pdf = (tmp_path / f"debate_corpus/pdfs/{row['urn']}.pdf").read_bytes()
        pages = extract_typeset_pages(pdf)
        entry = manifest[row["urn"]]
        assert (entry.n_pages, entry.n_bytes, entry.error) == (
            len(pages),
            len(pdf),
            None,
        )
        assert b"/MediaBox[0 0 595 842]" in pdf
        assert max(map(len, pages)) <= LINES_PER_PAGE

        fonts, lines = zip(*itertools.chain.from_iterable(pages))
        assert max(map(len, lines)) <= LINE_LENGTH
        assert "".join("".join(lines).split()) == "".join(row["document"].split())
        n_heading_lines = len(row["document"].partition("\n\n")[0].split("\n"))
        assert fonts == ("Courier-Bold",) * n_heading_lines + ("Courier",) * (
            len(lines) - n_heading_lines
        )


def test_append_recovers_from_interruption_and_preserves_existing_urns(
    spark, tmp_path, monkeypatch
):
    def append_files(*files):
        data = write_tables(tmp_path / f"data-{len(files)}", debate_files=list(files))
        return collect_sorted_tuples(
            jobs.debate_corpus_append(
                spark, data, str(tmp_path), loads_until=[None]
            ).select("urn", "load_no", "text")
        )

    files = [
        debate_file("bad.xml", content=b"<"),
        debate_file("m.xml", speech("one")),
        debate_file("a.xml", speech("two")),
    ]
    assert append_files(*files[:1]) == []
    assert append_files(*files[:2]) == [("deb-AI-260612-1", 2, "one")]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(SharedPath, "write_text", stop)
        append_files(*files)
    assert (
        append_files(*files)
        == append_files(*files)
        == [("deb-AI-260612-1", 2, "one"), ("deb-AI-260612-2", 3, "two")]
    )
    processed_files_df = spark.read.parquet(
        str(tmp_path / "debate_store/files")
    ).select("path", "status")
    assert collect_sorted_tuples(processed_files_df) == [
        ("a.xml", "ok"),
        ("bad.xml", "malformed"),
        ("m.xml", "ok"),
    ]


def test_search_matches_whole_words_and_counts_overlaps(spark, tmp_path):
    data = write_tables(
        tmp_path,
        debate_files=[debate_file("a.xml", speech("Hear, hear; hear! (Unheard.)"))],
    )
    matches_df = jobs.debate_subject_search(
        spark, data, terms=["Hear-hear", "heard", ".*"]
    )
    assert collect_sorted_tuples(matches_df) == [
        ("deb-AI-260612-1", "Hear-hear", 2, 1, "hear hear hear unheard")
    ]


def test_length_quantiles_are_within_rank_error(spark, any_data):
    groups = group_rows(
        [row for row in expected.debate_speeches(any_data) if row["text"]], "pp", "lg"
    )
    estimates = jobs.approx_speech_length(spark, any_data).collect()
    assert sorted((row.pp, row.lg) for row in estimates) == sorted(groups)
    for row in estimates:
        lengths = sorted(
            len(speech_row["text"]) for speech_row in groups[row.pp, row.lg]
        )
        assert (row.n_speeches, row.max_length) == (len(lengths), lengths[-1])
        for quantile, length in (
            (0.5, row.p50_length),
            (0.9, row.p90_length),
            (0.99, row.p99_length),
        ):
            n_shorter = lengths.index(length)
            assert (
                n_shorter / len(lengths) - 0.005
                <= quantile
                <= (n_shorter + lengths.count(length)) / len(lengths) + 0.005
            )


def assert_phrase_bounds(spark, data):
    estimates_by_language = group_rows(
        collect_dicts(jobs.approx_frequent_phrases(spark, data)), "lg"
    )
    for language, speeches in group_rows(expected.debate_speeches(data), "lg").items():
        exact_counts = Counter(
            " ".join(bigram)
            for row in speeches
            for bigram in itertools.pairwise(row["words"])
        )
        rows, total = estimates_by_language.pop(language, []), exact_counts.total()
        assert {row["phrase"] for row in rows} >= {
            phrase for phrase, count in exact_counts.items() if count * 1000 >= total
        }
        for row in rows:
            assert (
                row["total_phrases"] == total
                and exact_counts[row["phrase"]] >= 0.0008 * total
            )
            assert (
                abs(row["approx_uses"] - exact_counts[row["phrase"]]) <= 0.0002 * total
            )
    assert not estimates_by_language


def test_frequent_phrases_are_within_error_bounds(spark, any_data):
    assert_phrase_bounds(spark, any_data)


def test_frequent_phrases_are_within_error_bounds_when_sketch_overflows(
    spark, tmp_path
):
    rng = random.Random(3)
    vocabulary = [
        "".join(letters) for letters in itertools.product("abcdefghij", repeat=4)
    ]
    injected_phrases = [
        f"{word} {word}"
        for count, word in zip(range(250, 450, 2), vocabulary)
        for _ in range(count)
    ]
    fragments = injected_phrases + rng.choices(vocabulary, k=300_000)
    rng.shuffle(fragments)
    files = [
        debate_file(f"{batch_no}.xml", speech(" ".join(batch)))
        for batch_no, batch in enumerate(itertools.batched(fragments, 5000))
    ]
    assert_phrase_bounds(spark, write_tables(tmp_path, debate_files=files))


def test_topic_model_recovers_topics_with_imbalanced_languages(spark, tmp_path):
    rng = random.Random(5)
    # Over 20,000 noise words, each more frequent than any topic word in the underrepresented language.
    noise_words = [
        "x" + "".join(letters)
        for letters in itertools.product("abcdefghijkl", repeat=4)
    ] * 8
    rng.shuffle(noise_words)

    def generate_speeches(stem, stop_words, n_speeches, n_noise_words):
        for _ in range(n_speeches):
            topic_words = [
                stem + letter for letter in rng.sample("abcdefghijklmn", 7)
            ] * 9
            yield speech(
                " ".join(
                    [
                        stop_words,
                        *topic_words,
                        *(noise_words.pop() for _ in range(n_noise_words)),
                    ]
                )
            )

    files = [
        debate_file(f"{stem}.xml", *generate_speeches(stem, "the and", 300, 184))
        for stem in ("farm", "rail", "bank")
    ]
    files += [
        debate_file(f"{stem}.xml", *generate_speeches(stem, "το και", 8, 0))
        for stem in ("νερό", "ψάρι")
    ]
    files.append(debate_file("other.xml", speech("the"), speech("42")))
    rows = jobs.debate_topics(
        spark, write_tables(tmp_path, debate_files=files), str(tmp_path), k=6
    ).collect()
    assigned_rows = [row for row in rows if row.topic_no]
    assert len(rows) == 918 and len(assigned_rows) == 917
    for row in assigned_rows:
        assert sum(row.topic_mix.values()) == pytest.approx(1)
        assert (
            row.topic_share
            == row.topic_mix[row.topic_no]
            == max(row.topic_mix.values())
        )
    for path, file_rows in group_rows(
        [row for row in assigned_rows if row.path != "other.xml"], "path"
    ).items():
        assert sum(
            row.topic_words[0].startswith(path.removesuffix(".xml"))
            for row in file_rows
        ) > 0.9 * len(file_rows)
    topics = spark.read.parquet(str(tmp_path / "debate_topics/topics")).collect()
    assert {topic.topic_no for topic in topics} == {
        row.topic_no for row in assigned_rows
    }
    assert {topic.language for topic in topics} == {"the", "το"}


def test_topic_model_handles_insufficient_training_data(spark, odd_data, empty_data):
    assert jobs.debate_topics(spark, odd_data).count() == len(
        expected.debate_speeches(odd_data)
    )
    assert jobs.debate_topics(spark, empty_data).collect() == []
