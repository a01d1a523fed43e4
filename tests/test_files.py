"""File-keeping jobs against their reference SQL, and the write-back steps."""

from __future__ import annotations

import datetime as dt

import pytest
from rxledger.plans import files as fp
from tests.oracle import assert_same_rows

CASES = [
    (fp.pending_files, fp.PENDING_FILES_SQL),
    (fp.latest_import, fp.LATEST_IMPORT_SQL),
    (fp.latest_snapshot, fp.LATEST_SNAPSHOT_SQL),
    (fp.archive_backlog, fp.ARCHIVE_BACKLOG_SQL),
    (fp.restore_backlog, fp.RESTORE_BACKLOG_SQL),
    (fp.changed_snapshots, fp.CHANGED_SNAPSHOTS_SQL),
    (fp.file_periods, fp.FILE_PERIODS_SQL),
    (fp.classify_landed_files, fp.CLASSIFY_LANDED_FILES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, mid_dir, odd_dir, fn, sql):
    for d in (mid_dir, odd_dir):
        assert_same_rows(fn(spark, d), d, sql)


LOG = "path string, kind string, source string, event_at timestamp, bytes bigint"


def _log(spark, rows):
    t = dt.datetime(2016, 1, 1)
    return spark.createDataFrame([(p, k, s, t + dt.timedelta(days=i), None) for i, (p, k, s) in enumerate(rows)], LOG)


def test_store_only_changed_snapshots(spark, small_dir, scratch):
    fp.store_changed_snapshots(spark, small_dir, scratch + "/snapshots")
    stored = spark.read.parquet(scratch + "/snapshots").select("snapshot").distinct().count()
    assert stored == fp.changed_snapshots(spark, small_dir).filter("changed").count()
