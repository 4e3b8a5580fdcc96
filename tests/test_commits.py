"""Committed outputs and keyed merges: replays are no-ops, unfinished writes stay invisible."""

import os
import tempfile
from types import SimpleNamespace

import pytest

from tessera.operators.merge import compact, read_merged
from tessera.sources import commits
from tessera.sources.commits import read_all, read_latest, write_committed


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_committed_names_are_written_once(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="commits-"), "out")
    a = spark.createDataFrame([(1, "a")], "k int, v string")
    b = spark.createDataFrame([(2, "b")], "k int, v string")
    assert write_committed(a, root, "000001")
    assert not write_committed(b, root, "000001")
    assert write_committed(b, root, "000002")
    assert _rows(read_latest(spark, root)) == [(2, "b")]
    assert _rows(read_all(spark, root)) == [(1, "a"), (2, "b")]


SCHEMA = "k int, version int, v string"


def _batch(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def _current(spark, target):
    return _rows(read_merged(spark, target, ["k"], ["version"]))


def test_merge_keeps_winners_and_ignores_unfinished_writes(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="merge-"), "table")
    assert read_merged(spark, target, ["k"], ["version"]) is None and not compact(spark, target, ["k"], ["version"])
    assert write_committed(_batch(spark, (1, 1, "a"), (2, 1, "b"), (3, 1, "c")), target, "day-0")
    # An attempt that wrote its files but never committed them, as after a crash.
    _batch(spark, (1, 9, "lost")).write.parquet(f"{target}/data/day-1-crashed")
    batch = _batch(spark, (1, 2, "a2"), (4, 1, "d"), (2, 0, "old"))
    assert write_committed(batch, target, "day-1")
    assert not write_committed(batch, target, "day-1")
    assert write_committed(batch, target, "day-1-again")
    assert _current(spark, target) == [(1, 2, "a2"), (2, 1, "b"), (3, 1, "c"), (4, 1, "d")]


def test_a_marker_that_was_never_finished_hides_nothing(spark, monkeypatch):
    target = os.path.join(tempfile.mkdtemp(prefix="merge-"), "table")
    assert write_committed(_batch(spark, (1, 1, "a")), target, "000")

    def die(payload):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(commits, "json", SimpleNamespace(dumps=die))
        write_committed(_batch(spark, (2, 1, "b")), target, "001")
    assert any(n.startswith("001") for n in os.listdir(f"{target}/_unfinished"))
    assert _current(spark, target) == [(1, 1, "a")]
    assert write_committed(_batch(spark, (2, 1, "b")), target, "001")
    assert _current(spark, target) == [(1, 1, "a"), (2, 1, "b")]


def test_a_marker_is_never_replaced(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="commits-"), "out")
    commits.create_marker(spark, root, "x", {"n": 1})
    with pytest.raises(commits.Py4JJavaError):
        commits.create_marker(spark, root, "x", {"n": 2})
    assert commits.read_marker(spark, f"{root}/_commits/x") == {"n": 1}


def test_compaction_keeps_winners_and_later_batches(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="merge-"), "table")
    for version in range(3):
        write_committed(_batch(spark, (1, version, f"v{version}"), (10 + version, 0, "x")), target, f"{version:03d}")
        if version:
            before = _current(spark, target)
            assert compact(spark, target, ["k"], ["version"])
            assert _current(spark, target) == before
            assert read_all(spark, target).count() == len(before)
    assert not write_committed(_batch(spark, (1, 9, "replayed")), target, "000")
    write_committed(_batch(spark, (10, 1, "y")), target, "003")
    assert _current(spark, target) == [(1, 2, "v2"), (10, 1, "y"), (11, 0, "x"), (12, 0, "x")]


def test_batches_committed_during_a_compaction_stay(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="merge-"), "table")
    write_committed(_batch(spark, (1, 1, "a")), target, "000")

    def slow(rows):
        write_committed(_batch(spark, (2, 1, "b")), target, "001")
        return rows

    assert commits.compact(spark, target, slow)
    assert _current(spark, target) == [(1, 1, "a"), (2, 1, "b")]
