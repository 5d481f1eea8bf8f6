"""Tests for listing and scanning raw input folders."""

import os

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from civicmill.sources import filesystem, folders
from civicmill.sources.files import scan_files, scan_named_files
from civicmill.sources.folders import (
    add_file_metadata,
    iter_folder_entries,
    list_file_names,
)
from tests.helpers import collect_sorted_tuples


def test_flat_folder_listing_is_repartitioned_before_fetching_sizes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "_NAMES_PER_TASK", 500)
    sizes = {f"{'._x'[i % 3]}{i}": i % 5 for i in range(3000)}
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    names_df = list_file_names(spark, str(tmp_path))
    assert collect_sorted_tuples(names_df) == [
        (name, None, None) for name in sorted(sizes)
    ]
    metadata_pd = (
        add_file_metadata(names_df, str(tmp_path))
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert dict(zip(metadata_pd["path"], metadata_pd["size"])) == sizes
    assert metadata_pd["task"].value_counts().between(400, 600).all()


def test_listing_is_consumed_lazily_in_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "_NAMES_PER_BATCH", 40)
    for i in range(100):
        (tmp_path / str(i)).touch()
    entries = iter_folder_entries(fs.LocalFileSystem(), str(tmp_path), "")
    assert (
        next(
            folders._iter_record_batches(entries, folders._ENTRIES_ARROW_SCHEMA)
        ).num_rows
        == 40
    )
    assert len(list(entries)) == 60


def test_non_local_filesystem_listing_includes_sizes(tmp_path):
    (tmp_path / "in/sub/deep").mkdir(parents=True)
    (tmp_path / "in/sub/a").write_bytes(b"abc")
    entries = iter_folder_entries(
        fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), "in", "sub"
    )
    assert {
        entry["path"]: (entry["size"], entry["is_folder"]) for entry in entries
    } == {"sub/a": (3, False), "sub/deep": (None, True)}


def test_unreadable_files_are_returned_with_null_content(spark, tmp_path):
    (tmp_path / "_sub/.deep").mkdir(parents=True)
    (tmp_path / "_sub/.deep/empty").touch()
    (tmp_path / "loop").symlink_to(tmp_path / "loop")
    (tmp_path / os.fsdecode(b"caf\xe9")).touch()
    os.mkfifo(tmp_path / "pipe")
    assert collect_sorted_tuples(
        scan_files(spark, str(tmp_path), recursive=True).select("path", "content")
    ) == [
        ("_sub/.deep/empty", b""),
        ("caf\ufffd", None),
        ("loop", None),
        ("pipe", None),
    ]


def test_scan_fails_fast_on_filesystem_unsupported_by_pyarrow(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        filesystem,
        "open_location",
        lambda _: fs.FileSystem.from_uri("unknown://bucket/folder"),
    )
    with pytest.raises(OSError, match="PyArrow cannot reach"):
        scan_files(spark, str(tmp_path))


def test_scan_follows_symlinks_and_reports_cycles(spark, tmp_path):
    for folder in ("in/a", "in/b", "elsewhere"):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "file").write_text(folder)
    links = {
        "in/self": "in",
        "in/a/up": ".",
        "in/a/to-b": "in/b",
        "in/b/to-a": "in/a",
        "in/out": "elsewhere",
    }
    for link, target in links.items():
        (tmp_path / link).symlink_to(tmp_path / target)
    assert dict(
        collect_sorted_tuples(
            scan_files(spark, str(tmp_path / "in"), recursive=True).select(
                "path", "content"
            )
        )
    ) == {
        **dict.fromkeys(["a/file", "b/to-a/file"], b"in/a"),
        **dict.fromkeys(["b/file", "a/to-b/file"], b"in/b"),
        **dict.fromkeys(["self", "a/up", "b/to-a/up", "a/to-b/to-a", "b/to-a/to-b"]),
        "out/file": b"elsewhere",
    }


def test_unlistable_subfolder_is_reported_but_missing_root_raises(spark, tmp_path):
    (tmp_path / os.fsdecode(b"caf\xe9")).mkdir()
    (tmp_path / "file").write_bytes(b"read")
    files_df = scan_files(spark, str(tmp_path), recursive=True).select(
        "path", "content"
    )
    assert collect_sorted_tuples(files_df) == [("caf\ufffd", None), ("file", b"read")]
    with pytest.raises(FileNotFoundError):
        list(iter_folder_entries(fs.LocalFileSystem(), str(tmp_path / "gone"), ""))


def test_scan_named_files_deduplicates_names_and_rejects_path_traversal(
    spark, tmp_path
):
    (tmp_path / "in/sub").mkdir(parents=True)
    valid_files = {"_empty": b"", "sub/100% é#.pdf": b"text"}
    for name, content in (
        valid_files | {"unnamed": b"no", "../outside": b"no"}
    ).items():
        (tmp_path / "in" / name).write_bytes(content)
    invalid_names = [
        "absent",
        "",
        "sub",
        "../outside",
        "sub/../../outside",
        str(tmp_path / "outside"),
        "a\0b",
        "x" * 5000,
    ]
    rows = [(name, 1) for name in [*valid_files, *valid_files, *invalid_names, None]]
    names_df = spark.createDataFrame(rows, "file string, size int")
    files_df = scan_named_files(names_df, str(tmp_path / "in"), "file").selectExpr(
        "path", "content", "error IS NOT NULL"
    )
    expected = [(*file, False) for file in valid_files.items()] + [
        (name, None, True) for name in invalid_names
    ]
    assert sorted(collect_sorted_tuples(files_df)) == sorted(expected)
    assert (
        scan_named_files(names_df.limit(0), str(tmp_path / "in"), "file").collect()
        == []
    )
