"""Tests that compaction changes the files scanned without changing query results."""

import pytest

from civicmill.sources.filesystem import SharedPath
from civicmill.sources.store import TableStore
from tests.helpers import stop, collect_sorted_tuples

ROWS = [(0, 1, 1), (0, 2, 2), (0, 3, 3), (1, 2, 2), (1, 3, 3), (2, 3, 3)]


def values(spark, n_keys):
    return spark.range(n_keys).selectExpr("id AS key", f"{n_keys} AS value")


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for n_keys in (1, 2, 3):
        store.commit(values=values(spark, n_keys), nothing=values(spark, 0))
    return store


def test_compaction_merges_loads_into_one_file(store):
    store.compact()
    assert collect_sorted_tuples(store.rows("values")) == ROWS
    assert len(store.rows("values").inputFiles()) == 1
    assert store.rows("nothing").collect() == []


def test_new_loads_and_tables_are_readable_and_included_in_next_compaction(
    spark, store
):
    store.compact()
    store.commit(values=values(spark, 1), others=values(spark, 1))
    for _ in range(2):
        assert collect_sorted_tuples(store.current("values", ["key"])) == [
            (0, 1),
            (1, 3),
            (2, 3),
        ]
        assert collect_sorted_tuples(store.rows("others", "key bigint")) == [(0, 4)]
        store.compact()
    assert len(store.rows("values").inputFiles()) == 1


def test_readers_ignore_interrupted_commit_and_compaction(spark, store, monkeypatch):
    for operation in (lambda: store.commit(values=values(spark, 9)), store.compact):
        with monkeypatch.context() as patched, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patched.setattr(SharedPath, "write_text", stop)
            operation()
    assert all("load_no=" in path for path in store.rows("values").inputFiles())
    store.compact()
    assert collect_sorted_tuples(store.rows("values")) == ROWS
    store.commit(values=values(spark, 1))
    assert collect_sorted_tuples(store.rows("values")) == sorted([*ROWS, (0, 1, 4)])


def test_compacting_empty_store_is_noop(spark, tmp_path):
    TableStore(spark, str(tmp_path)).compact()
    assert list(tmp_path.iterdir()) == []
