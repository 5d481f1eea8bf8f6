"""Tests for consultation job outputs and for the approximate and ML jobs. All responses are synthetic."""

import json
import random
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from civicmill.plans.consultations import attachments, jobs, user_types
from tests.brute_force import consultations as expected
from tests.brute_force.common import group_rows
from tests.builders import link, listing_page, response_page, response_url
from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    read_rows,
    collect_dicts,
    stop,
    collect_sorted_tuples,
    write_tables,
)

EXPORT_COLUMNS = """
    name country feedback_url page feedback_reference user_type feedback_text pdf_downloaded pdf_filename pdf_text
""".split()


def only(data_dir: str, *tables: str) -> dict[str, str]:
    return {name: f"{data_dir}/{name}.parquet" for name in tables}


@pytest.mark.parametrize(
    ("job", "n_columns"), [("consultation_responses", 7), ("consultation_corpus", 10)]
)
def test_each_crawl_is_written_in_listing_order(
    spark, sample_data, tmp_path, either_size, job, n_columns
):
    def format_csv_value(value):
        return (
            ""
            if value is None
            else str(value).lower() if isinstance(value, bool) else str(value)
        )

    getattr(jobs, job)(spark, sample_data, str(tmp_path))
    actual_by_run = {
        path.name.removeprefix("run="): [
            list(row.items()) for row in read_csv_rows(path)
        ]
        for path in tmp_path.glob(f"{job}/runs/run=*")
    }
    expected_by_run = group_rows(expected.consultation_corpus(sample_data), "run")
    assert actual_by_run == {
        page["run"]: [] for page in read_rows(sample_data, "listing_pages")
    } | {
        run: [
            [(name, format_csv_value(row[name])) for name in EXPORT_COLUMNS[:n_columns]]
            for row in rows
        ]
        for run, rows in expected_by_run.items()
    }


def test_corpus_resumes_after_last_completed_stage(
    spark, odd_data, empty_data, tmp_path, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(attachments, "attach_files", stop)
        jobs.consultation_corpus(spark, odd_data, str(tmp_path))
    resumed_df = jobs.consultation_corpus(
        spark, only(odd_data, "attachment_files"), str(tmp_path)
    )
    assert_same_rows(resumed_df, expected.consultation_corpus(odd_data))

    output_dir = tmp_path / "consultation_corpus"
    assert json.loads((output_dir / "summary.json").read_text()) == {
        "total": 10,
        "downloaded": 4,
        "with_text": 2,
    }
    assert {
        stage.name: len(read_csv_rows(stage)) for stage in output_dir.glob("skipped/*")
    } == {"listings": 2, "details": 1, "text": 4}
    assert jobs.consultation_corpus(spark, empty_data, str(tmp_path)).count() == 0


def test_malformed_pages_are_reported_without_stopping_crawl(spark, tmp_path):
    # A character reference with too many digits to parse as an integer.
    invalid_char_ref = f"&#{'9' * 5000};"
    listings = [
        listing_page("run", 1, link(1, invalid_char_ref)),
        listing_page("run", 2, link(2)),
    ]
    data = write_tables(
        tmp_path,
        listing_pages=listings,
        feedback_pages=[response_page(2, invalid_char_ref)],
    )
    assert jobs.consultation_responses(
        spark, data, str(tmp_path)
    ).first().feedback_url == response_url(2)
    skipped = [
        row
        for stage in tmp_path.glob("consultation_responses/skipped/*")
        for row in read_csv_rows(stage)
    ]
    assert {row["item"]: row["reason"] for row in skipped} == {
        "run/1": "malformed",
        response_url(2): "malformed",
    }


def test_running_single_stage_invalidates_downstream_stages(spark, odd_data, tmp_path):
    def run_stage(stage):
        return jobs.consultation_corpus(spark, odd_data, str(tmp_path), stage=stage)

    assert run_stage("listings").columns[-1] == "feedback_url"
    assert "feedback_text" in run_stage("details").columns
    run_stage("listings")
    with pytest.raises(ValueError, match="needs the stage 'details'"):
        run_stage("downloads")
    with pytest.raises(ValueError, match="unknown stage"):
        run_stage("all")


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("attachment_status", ["pdf_downloaded", "pdf_filename"]),
        ("attachment_text", ["pdf_text"]),
    ],
)
def test_working_copy_updates_preserve_other_columns_and_are_idempotent(
    spark, odd_data, tmp_path, job, columns
):
    run_job = getattr(jobs, f"consultation_{job}")
    sheets_dir = tmp_path / job / "sheets"
    run_job(spark, odd_data, str(tmp_path))
    copies = {
        str(path.relative_to(sheets_dir)): path.read_bytes().decode()
        for path in sheets_dir.rglob("*.csv")
    }
    originals = {
        sheet["path"]: expected.parse_sheet(sheet["content"])
        for sheet in read_rows(odd_data, "response_sheets")
    }
    assert copies.keys() == {path for path, records in originals.items() if records}

    updates = group_rows(getattr(expected, f"consultation_{job}")(odd_data), "path")
    for path, content in copies.items():
        header, *records = originals[path]
        header = header + [name for name in columns if name not in header]
        expected_records = [header]
        for record, row in zip(records, updates[path], strict=True):
            new_values = {
                name: "" if row[name] is None else str(row[name]) for name in columns
            }
            expected_records.append(
                [
                    new_values.get(name, value)
                    for name, value in zip(header, record + [""] * len(header))
                ]
            )
        assert expected.parse_sheet(content) == expected_records

    other_tables = only(
        odd_data, "feedback_pages", "download_polls", "attachment_files"
    )
    run_job(spark, other_tables | {"response_sheets": str(sheets_dir)}, str(tmp_path))
    assert {
        path: (sheets_dir / path).read_bytes().decode() for path in copies
    } == copies
    assert (
        sum(
            row["reason"] == "rejected"
            for row in read_csv_rows(tmp_path / job / "skipped")
        )
        == 0
    )
    assert list(json.loads((tmp_path / job / "summary.json").read_text()).values()) == (
        [8, 2, 6] if len(columns) == 2 else [8, 3, 5]
    )


def test_rejected_sheets_are_reported_with_their_reasons(spark, odd_data, tmp_path):
    jobs.response_sheet_rows(spark, odd_data, str(tmp_path))
    assert {
        row["item"]: row["message"]
        for row in read_csv_rows(tmp_path / "response_sheets/skipped")
    } == {
        "empty.csv": "the sheet has no header",
        "unlinked.csv": "the header lacks feedback_url",
        "open.csv": "a quoted field is never closed",
        "long.csv": "a record has more fields than the header",
    }


def test_falls_back_to_next_reader_on_error_or_blank_text(spark):
    primary_pages = {b"a": ["one", None, "", "two"], b"b": [" "], b"c": [" "]}
    fallback_pages = {b"b": ["rescued"], b"d": ["late"]}
    readers = {
        "first": lambda pdf: primary_pages[pdf[5:6]],
        "second": lambda pdf: fallback_pages[pdf[5:6]],
    }
    files_df = spark.createDataFrame(
        [(name, f"%PDF-{name}%%EOF".encode()) for name in "abcde"],
        "path string, content binary",
    )
    assert collect_sorted_tuples(
        attachments.extract_document_text(files_df, readers).drop("error")
    ) == [
        ("a", "ok", 4, "one\n\ntwo", "first"),
        ("b", "ok", 1, "rescued", "second"),
        ("c", "ok", 1, " ", "first"),
        ("d", "ok", 1, "late", "second"),
        ("e", "unreadable", None, "", None),
    ]


def test_approx_reach_is_close_to_exact_distinct_count(spark, any_data):
    names_by_group = {("all", ""): []}
    for row in expected.feedback_links(any_data) + expected.response_sheet_rows(
        any_data
    ):
        name = (row["name"] or "").strip().lower()
        if name not in ("", "anonymous"):
            names_by_group["all", ""].append(name)
            names_by_group.setdefault(("country", row["country"] or ""), []).append(
                name
            )
    estimates = {
        (row.scope, row.country): tuple(row[2:])
        for row in jobs.approx_respondent_reach(spark, any_data).collect()
    }
    assert estimates == {
        key: (len(names), pytest.approx(len(set(names)), rel=0.03))
        for key, names in names_by_group.items()
    }


def test_user_type_model_beats_majority_class_baseline(spark, data_root, tmp_path):
    data = str(data_root / "sf0.1")
    predictions_df = jobs.respondent_type_model(spark, data, str(tmp_path))
    subsets = group_rows(collect_dicts(predictions_df), "subset")
    train_label_counts = Counter(row["user_type"] for row in subsets["train"])
    accuracy = sum(
        row["predicted_type"] == row["user_type"] for row in subsets["test"]
    ) / len(subsets["test"])
    baseline = sum(
        row["user_type"] == train_label_counts.most_common(1)[0][0]
        for row in subsets["test"]
    ) / len(subsets["test"])
    assert accuracy >= baseline + 0.15
    assert {
        row["predicted_type"] for rows in subsets.values() for row in rows
    } <= train_label_counts.keys()
    summary = json.loads((tmp_path / "respondent_type_model/summary.json").read_text())
    assert summary == pytest.approx(
        {
            "training_rows": train_label_counts.total(),
            "test_accuracy": accuracy,
            "baseline_accuracy": baseline,
        }
    )

    uppercase_df = user_types.assign_train_test_split(
        jobs.feedback_details(spark, data)
    ).withColumn("feedback_text", F.upper("feedback_text"))
    assert collect_sorted_tuples(
        jobs.respondent_type_predictions(spark, data, str(tmp_path))
    ) == collect_sorted_tuples(predictions_df)
    saved_model = PipelineModel.load(str(tmp_path / "respondent_type_model/model"))
    assert collect_sorted_tuples(
        user_types.predict_user_types(saved_model, uppercase_df).drop("feedback_text")
    ) == collect_sorted_tuples(predictions_df)


@pytest.mark.parametrize(("first_number", "prediction"), [(1, "Company"), (10, None)])
def test_user_type_model_is_not_trained_on_test_rows(
    spark, tmp_path, first_number, prediction
):
    pages = [
        response_page(first_number),
        response_page(5, "Wages", "Trade union"),
        response_page(6, "42", ""),
        response_page(7, ""),
    ]
    rows = jobs.respondent_type_model(
        spark, write_tables(tmp_path, feedback_pages=pages)
    ).collect()
    assert [row.predicted_type for row in rows] == [prediction] * 3


def test_themes_match_ground_truth_across_subjects_and_languages(spark, tmp_path):
    rng = random.Random(11)
    user_types = ["Company", "Trade union", "Citizen"]
    languages = {
        "the and of": ["cost", "wage", "noise"],
        "der und von": ["preis", "lohn", "lärm"],
    }
    pages = []
    links_by_run = {"rail": [], "farm": [], "tiny": []}
    for i in range(240):
        run = "rail" if i < 150 else "farm" if i < 234 else "tiny"
        stop_words, stems = list(languages.items())[i % 4 == 1]
        theme_words = [
            stems[i % 3] + letter for letter in rng.sample("abcdefghijkl", 6)
        ]
        subject_words = [
            stop_words[:3] + run + letter for letter in rng.sample("abcdefghijkl", 8)
        ]
        text = " ".join([stop_words, *subject_words, *theme_words]) if i else ""
        pages.append(response_page(i, text, user_types[i % 3]))
        links_by_run[run].append(link(i))
    listings = [listing_page(run, 1, *links) for run, links in links_by_run.items()]
    data = write_tables(
        tmp_path,
        listing_pages=listings,
        feedback_pages=pages,
        download_polls=[],
        attachment_files=[],
    )

    summary = collect_dicts(
        jobs.consultation_themes(spark, data, str(tmp_path), n_themes=8)
    )
    assert sum(row["n_responses"] for row in summary) == 240
    fit_metrics = json.loads(
        (tmp_path / "consultation_themes/summary.json").read_text()
    )
    assert 1 <= fit_metrics["iterations"] <= 8 and fit_metrics["settled"] == (
        fit_metrics["moved_share"] <= 0.02
    )
    stems_by_user_type = dict(zip(user_types, zip(*languages.values())))
    matched_rows = [
        row
        for row in summary
        if row["theme_no"]
        and row["theme_words"][0].startswith(stems_by_user_type[row["user_type"]])
    ]
    assert sum(row["n_responses"] for row in matched_rows) >= 0.9 * 240
    assert sum(row["n_responses"] for row in matched_rows if row["run"] == "tiny") == 6
    assert all(row["share_of_theme"] == 1 for row in matched_rows)
    responses_df = spark.read.parquet(str(tmp_path / "consultation_themes/responses"))
    assert collect_sorted_tuples(
        responses_df.filter("theme_no IS NULL").select("feedback_url")
    ) == [(response_url(0),)]


def test_user_type_model_vocabulary_size_is_not_capped(spark):
    word_expr = "translate(string(id div 50), '0123456789', 'abcdefghij')"
    words_df = spark.range(50 * 21_000).selectExpr(
        "id % 50 AS copy", "id div 50 % 420 AS part", f"{word_expr} AS word"
    )
    train_df = words_df.groupBy("copy", "part").agg(
        F.concat_ws(" ", F.collect_list("word")).alias("feedback_text")
    )
    model = user_types.fit_classifier(
        train_df.withColumn("user_type", F.expr("string(part % 2)"))
    )
    assert len(model.stages[0].vocabulary) > 20_000


def test_themes_count_every_response_once(spark, odd_data, empty_data):
    distinct_responses = group_rows(
        expected.consultation_corpus(odd_data), "run", "feedback_url"
    )
    assert sum(
        row.n_responses for row in jobs.consultation_themes(spark, odd_data).collect()
    ) == len(distinct_responses)
    assert jobs.consultation_themes(spark, empty_data).collect() == []
