"""Removing entries from the log: marks instead of rewrites, exact retention, and what a replay may bring back."""

import glob
import os
import random

from signalyard.operators.eventlog import EventLog

ENTRY = "tenant string, stream string, entry_id string, data map<string,string>"


def files(folder):
    """Entry files with the time they were written."""
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/tenant=*/**/*.parquet", recursive=True)}


def entries(log):
    return sorted((r.tenant, r.stream, r.id_ms, r.id_seq) for r in log.entries().collect())


def batch(spark, keys):
    return spark.createDataFrame([(t, s, f"{ms}-{seq}", {"v": "x"}) for t, s, ms, seq in keys], ENTRY)


def test_delete_marks_entries_and_rewrites_nothing(spark, scratch):
    log = EventLog(spark, f"{scratch}/log")
    keys = [("t", s, i, 0) for s in ("a", "b") for i in range(1, 9)]
    log.import_entries(batch(spark, keys))
    before = files(log.path)
    ids = spark.createDataFrame([(2, 0), (3, 0), (50, 0)], "id_ms bigint, id_seq bigint")
    log.delete("t", "a", ids)
    left = [k for k in keys if k[1:3] not in (("a", 2), ("a", 3))]
    assert entries(log) == sorted(left) and files(log.path) == before
    log.import_entries(batch(spark, keys))  # the same batch, replayed
    assert entries(log) == sorted(left)
    log.import_entries(batch(spark, [("t", "a", 50, 0)]), 1)  # 50-0 was unknown when it was deleted
    left.append(("t", "a", 50, 0))
    assert entries(log) == sorted(left)
    assert log.merge_removed() == [("t", "a")]
    assert entries(log) == sorted(left) and log.stored().count() == len(left)
    assert log.merge_removed() == []


def test_trim_over_many_batches_matches_a_plain_sort(spark, scratch):
    rng = random.Random(3)
    log, held = EventLog(spark, f"{scratch}/log"), set()
    for number in range(5):
        # ranges of neighbouring batches overlap, and some entries lie in two batches
        new = {(t, s, number * 20 + rng.randint(0, 30), rng.randint(0, 12)) for t, s in (("t", "a"), ("t", "b:1"), ("u", "a"))
               for _ in range(12)}
        new |= set(rng.sample(sorted(held), min(len(held), 4)))
        log.import_entries(batch(spark, sorted(new)), number)
        held |= new

    def newest(n, after=None):
        keep = set()
        for stream in {k[:2] for k in held}:
            own = sorted(k for k in held if k[:2] == stream)
            keep |= set(own[-n:]) | {k for k in own if after and stream == after[0] and k[2:] > after[1]}
        return keep

    assert log.trim(1000) == [] and entries(log) == sorted(held)
    gone = sorted(held)[5]
    log.delete(*gone[:2], spark.createDataFrame([gone[2:]], "id_ms bigint, id_seq bigint"))
    held -= {gone}
    middle = sorted(k for k in held if k[:2] == ("t", "a"))[8]
    held = newest(20, (("t", "a"), middle[2:]))
    before = files(log.path)
    assert log.trim(20, {("t", "a"): f"{middle[2]}-{middle[3]}"}) == [("t", "a"), ("t", "b:1"), ("u", "a")]
    assert entries(log) == sorted(held)
    after = files(log.path)
    assert all(before[f] == at for f, at in after.items() if f in before)  # nothing that stays was rewritten
    held = newest(7)
    log.trim(7)
    assert entries(log) == sorted(held)
    assert len(files(log.path)) < len(before)
    assert log.trim(7) == []
    log.merge_removed()
    assert entries(log) == sorted(held) and log.stored().count() == len(held)
