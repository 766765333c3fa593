"""Vector search and revisits against brute force on small made-up rows."""

import random
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from ledgercube.llm.revisits import resolve_revisits
from ledgercube.llm.vector_search import top_inner_products


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    v = rng.integers(-9, 9, (300, 6))
    v[100:180] = v[100]  # many ties
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [None] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<bigint>")
    got = sorted(tuple(r) for r in top_inner_products(df, F.col("vec_id") % 50 == 0).collect())
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(v[q] @ v[i]), i) for i in range(300) if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert got == want
    assert top_inner_products(df.limit(0), F.lit(True)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    rng = random.Random(4)
    rows = [(1000, "revisit", None, None, None, None), (1001, "response", "http://a/0", datetime(2026, 1, 1), None, "x")]
    for i in range(300):
        url, tag = rng.choice(["http://a/0", "https://www.A:443/0#x", "http://b/?q=2&p=1", "http://b/?p=1&q=2"]), rng.choice("uv")
        full = rng.random() < 0.2
        status = "200 OK" if full else "304 Not Modified"
        head = f'HTTP/1.1 {status}\r\nETag: "{tag}"\r\nAge: {i}\r\nContent-Length: {i}'
        at = datetime(2026, 1, 1) + timedelta(minutes=rng.randrange(60))
        rows.append((i, "response" if full else "revisit", url, at, head, f"body {i}" if full else None))
    df = spark.createDataFrame(
        rows, "record_id long, warc_type string, target_uri string, warc_date timestamp, http_headers string, payload string")
    got = {r.record_id: r for r in resolve_revisits(df).collect()}
    assert got[1000].outcome == "no earlier response"
    site = lambda url: "a" if "/0" in url else "b"
    for i, kind, url, at, head, _ in rows[2:]:
        if kind == "revisit":
            before = [r for r in rows[2:] if r[1] == "response" and site(r[2]) == site(url) and (r[3], r[0]) < (at, i)]
            last = max(before, key=lambda r: (r[3], r[0]), default=None)
            same = last and last[4].split('"')[1] == head.split('"')[1]
            assert got[i].outcome == ("resolved" if same else "validators differ" if last else "no earlier response")
            assert got[i].response_id == (last[0] if same else None) and got[i].payload == (last[5] if same else None)
            if same:
                fields = {h.name: h.value for h in got[i].headers}
                assert fields["age"] == str(i) and fields["content-length"] == str(last[0])


def test_repeated_records_have_one_row_each(spark):
    # Made-up records, each of them twice.
    at = datetime(2026, 1, 1)
    rows = [("r", "response", "http://a/", at, "HTTP/1.1 200 OK\r\nETag: x", "body"),
            ("v", "revisit", "http://a/", at + timedelta(hours=1), "HTTP/1.1 304 Not Modified", None)] * 2
    df = spark.createDataFrame(
        rows, "record_id string, warc_type string, target_uri string, warc_date timestamp, http_headers string, payload string")
    got = resolve_revisits(df).collect()
    assert [(r.record_id, r.response_id, r.payload) for r in got] == [("v", "r", "body")] * 2
    assert resolve_revisits(df.where("false")).count() == 0
