"""Toxic passages: the scan against all passages of short texts, and held-out accuracy on the labelled documents."""

import random

import numpy as np

from signalyard.llm import toxic_passages


def plain_passages(scores):
    """Repeatedly take the highest passage (the shortest, leftmost of equals), then look on either side of it."""
    def search(a, b):
        sums = [(-sum(scores[i:j]), j - i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
        if not sums or min(sums)[0] >= 0:
            return []
        total, _, i, j = min(sums)
        return search(a, i) + [(-total, i, j)] + search(j, b)
    return search(0, len(scores))


def test_scan_finds_all_maximal_passages():
    rng = random.Random(5)
    for _ in range(300):
        # distinct sums, so that no two passages tie
        scores = [rng.choice([-1, 1]) * (rng.random() + 0.01) for _ in range(rng.randint(0, 14))]
        got = toxic_passages.best_passages(np.array(scores))
        assert [(a, b) for _, a, b in got] == [(a, b) for _, a, b in plain_passages(scores)]
        assert np.allclose([s for s, *_ in got], [s for s, *_ in plain_passages(scores)])


def test_scan_is_linear():
    scores = np.tile([1.0, -0.4, 0.2, -1.5], 100_000)
    assert len(toxic_passages.best_passages(scores)) > 0


def test_odd_rows(spark):
    # insults made up for the test, each time between other words
    rows = [(i, f"you w{i} numpty v{i} and a{i} numpty b{i}" if i % 3 == 0 else f"a calm w{i} remark v{i} about tea {i}")
            for i in range(300)]
    rows += [(None, "total numpty " * 5), (1000, None), (1001, ""), (1002, "...")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    model = toxic_passages.train(docs, labels)
    got = {r.doc_id: r for r in toxic_passages.rated(docs, model).collect()}
    assert len(got) == len(rows)
    assert all(got[i].predicted == int(i % 3 == 0) for i in range(300))
    assert got[None].predicted == 1 and not got[None].held_out
    assert [got[i].predicted for i in (1000, 1001, 1002)] == [0, 0, 0]
    first = got[3].passages[0]
    assert 0 <= first.first < first.stop <= 16
    nothing = toxic_passages.train(docs, labels.limit(0))
    assert toxic_passages.rated(docs, nothing).where("predicted = 1").count() == 0
    assert toxic_passages.rated(docs.limit(0), model).count() == 0


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rated = toxic_passages.rated(docs, toxic_passages.train(docs, labels)).join(labels, "doc_id").where("held_out")
    found = {(r.toxic, r.predicted): r["count"] for r in rated.groupBy("toxic", "predicted").count().collect()}
    assert found.get((0, 1), 0) <= 0.005 * found[0, 0]
    assert found[1, 1] >= 0.85 * (found[1, 1] + found.get((1, 0), 0))


def test_copies_of_a_text_speak_once(spark):
    copies = [(i, "the same long tale of rivers and hills" + " again" * (i % 2)) for i in range(60)]
    others = [(100 + i, f"some other tale {i} of towns and {i} roads") for i in range(300)]
    docs = spark.createDataFrame(copies + others, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in copies + others], "doc_id bigint, toxic int")
    assert (toxic_passages.train(docs, labels).scores > 0).sum() == 0
