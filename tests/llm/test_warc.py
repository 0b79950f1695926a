"""WARC archives: exact round trip, shared payloads and reads of selected records."""

import hashlib

from signalyard.llm import warc

LONG = "<p>déjà vu</p>" * 100


def test_round_trip(spark):
    rows = [(1, "http://a.example/", LONG), (2, None, LONG), (9, "http://b.example/x y\n", LONG), (3, "u", "short"),
            (4, "u", "short"), (5, "u", None), (6, "u", ""), (9, "u", LONG), (None, "u", LONG), (7, "u", LONG + "\r\n\r\n")]
    df = spark.createDataFrame([(*r, "mine") for r in rows], "page_id bigint, url string, html string, digest string")
    index = warc.write_archives(df)
    got = warc.read_records(index, payloads=True).collect()
    assert len(got) == len(rows)
    for r in got:
        whole = {(p, (h or "").encode()) for p, _, h in rows}
        if r.record_type == "response":
            assert (r.page_id, bytes(r.payload)) in whole and r.refers_to is None
            assert (len(r.payload), hashlib.sha1(r.payload).hexdigest()) == (r.payload_bytes, r.payload_digest)
        else:
            assert (r.page_id, r.refers_to, r.payload) in {(1, 9, None), (2, 9, None), (None, 9, None)}
            assert r.payload_digest == hashlib.sha1(LONG.encode()).hexdigest() and r.payload_bytes == len(LONG.encode())
    assert sum(r.record_type == "revisit" for r in got) == 3
    some = warc.read_records(index.where("page_id in (3, 7)"), payloads=True).collect()
    assert {(r.page_id, bytes(r.payload).decode()) for r in some} == {(3, "short"), (7, LONG + "\r\n\r\n")}


def test_empty(spark):
    empty = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read_records(warc.write_archives(empty)).count() == 0
