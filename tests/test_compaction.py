"""Compaction of change logs into buckets: what changes on disk, and that the result equals a plain reduction."""

from pathlib import Path
from random import Random

from sillage.streaming.runner import ChangeLog, Snapshots, compact


def _files(folder):
    return {p.relative_to(folder): p.stat().st_mtime_ns for p in Path(folder).glob("rows/**/*.parquet")}


def test_a_batch_with_one_key_leaves_other_buckets_alone(spark, tmp_path):
    log, snapshots = ChangeLog(str(tmp_path / "log")), Snapshots(str(tmp_path / "current"), bucket_rows=10)
    pick, latest = Random(4), {}

    def add(batch, keys):
        rows = [(key, at, f"{batch}-{at}") for at, key in enumerate(keys, 1000 * batch)]
        latest.update((key, (at, text)) for key, at, text in rows)
        log.write(spark.createDataFrame(rows, "key string, offset long, value string"), batch)
        found = compact(spark, log, snapshots, ["key"], "offset").select("key", "offset", "value").collect()
        assert {r.key: (r.offset, r.value) for r in found} == latest and len(found) == len(latest)
    add(0, [str(pick.randrange(30)) for _ in range(100)])
    add(1, [str(pick.randrange(90)) for _ in range(150)])  # more and smaller buckets
    before, (written, buckets, _) = _files(snapshots.folder), snapshots.list(spark)
    assert buckets >= 16
    add(2, ["7"])
    after, (now, same, through) = _files(snapshots.folder), snapshots.list(spark)
    assert same == buckets and through == 2 and before.items() <= after.items()
    assert len(after) == len(before) + 1 and sum(now[b] != written.get(b) for b in now) == 1


def test_empty_logs_and_batches(spark, tmp_path):
    log, snapshots = ChangeLog(str(tmp_path / "log")), Snapshots(str(tmp_path / "current"))
    schema = "key string, offset long"
    assert compact(spark, log, snapshots, ["key"], "offset", schema).count() == 0
    log.write(spark.createDataFrame([], schema), 0)
    assert compact(spark, log, snapshots, ["key"], "offset", schema).count() == 0
    log.write(spark.createDataFrame([("a", 1), (None, 2), (None, 3)], schema), 1)
    assert sorted((r.key or "", r.offset) for r in compact(spark, log, snapshots, ["key"], "offset").collect()) == [("", 3), ("a", 1)]
