"""Tests for mirroring the file collections. All files are synthetic."""

import os

import pytest

from civicmill.plans.overview import mirror
from civicmill.plans.overview.mirror import FileMirror
from civicmill.sources.filesystem import SharedPath
from tests.helpers import stop, collect_sorted_tuples


@pytest.fixture
def folders(tmp_path) -> dict:
    locations = {
        "debate_files": tmp_path / "xml",
        "attachment_files": tmp_path / "pdfs",
    }
    for location in locations.values():
        location.mkdir()
    return locations


def test_sync_reads_only_changed_files_and_supports_time_travel(
    spark, tmp_path, folders, monkeypatch
):
    file_mirror = FileMirror(spark, f"{tmp_path}/copy")
    xml_dir = folders["debate_files"]
    opened_paths = []
    original_read_listed = mirror.read_listed

    def spy_read_listed(listing_df, location):
        opened_paths.extend(row.path for row in listing_df.collect())
        return original_read_listed(listing_df, location)

    initial_files = {"_same": b"", "gone": b"gone", "longer": b"old", "touched": b"old"}
    for name, content in initial_files.items():
        (xml_dir / name).write_bytes(content)
    (folders["attachment_files"] / "gone").write_bytes(b"stays")
    file_mirror.sync(folders)

    monkeypatch.setattr(mirror, "read_listed", spy_read_listed)
    (xml_dir / "gone").rename(xml_dir / "moved")
    changed_files = {"longer": b"newer", "touched": b"new"}
    original_mtime_ns = (xml_dir / "longer").stat().st_mtime_ns
    for (name, content), mtime_ns in zip(changed_files.items(), (original_mtime_ns, 0)):
        (xml_dir / name).write_bytes(content)
        os.utime(xml_dir / name, ns=(mtime_ns, mtime_ns))
    file_mirror.sync(folders)
    file_mirror.sync(folders)

    assert sorted(opened_paths) == ["longer", "moved", "touched"]
    assert collect_sorted_tuples(
        file_mirror.history().filter("load_no > 1").select("path", "change", "load_no")
    ) == [
        ("gone", "vanished", 2),
        ("longer", "replaced", 2),
        ("moved", "new", 2),
        ("touched", "replaced", 2),
    ]

    def read_mirrored_files(*args) -> dict:
        return dict(
            collect_sorted_tuples(file_mirror.files(*args).select("path", "content"))
        )

    assert read_mirrored_files("debate_files", 1) == initial_files
    assert read_mirrored_files("debate_files") == changed_files | {
        "_same": b"",
        "moved": b"gone",
    }
    assert read_mirrored_files("attachment_files") == {"gone": b"stays"}


def test_interrupted_sync_is_not_committed_and_unreadable_file_stays_mirrored(
    spark, tmp_path, folders, monkeypatch
):
    file_mirror = FileMirror(spark, f"{tmp_path}/copy")
    target = tmp_path / "target"
    target.write_bytes(b"linked")
    (folders["debate_files"] / "a").symlink_to(target)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(SharedPath, "write_text", stop)
        file_mirror.sync(folders)
    assert file_mirror.history().collect() == []
    assert file_mirror.sync(folders).collect() == []
    target.unlink()
    assert collect_sorted_tuples(file_mirror.sync(folders).drop("message")) == [
        ("debate_files", "a", "unreadable")
    ]
    assert collect_sorted_tuples(
        file_mirror.history().select("path", "change", "load_no")
    ) == [("a", "new", 1)]
