"""Ranked search against a plain loop over all documents and items."""

import math
import re
from collections import Counter

import pytest

from ledgercube.llm import lexical_search
from ledgercube.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, top=10):
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    counted = [(doc, tf) for doc, tf in counted if tf]
    total, words = len(counted), sum(sum(tf.values()) for _, tf in counted)
    df = Counter(t for _, tf in counted for t in tf)
    out = []
    for item, text in items:
        wanted, scores = set(terms(text)), []
        for doc, tf in counted:
            m = 100 - 90 + 90 * sum(tf.values()) * total // words
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (1_000_000_000 * tf[t] // (1000 * tf[t] + 8 * m))
                for t in wanted if t in tf)
            if score > 0:
                scores.append((-score, doc is None, doc))
        scores.sort(key=lambda x: (x[0], x[1], x[2] or 0))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(scores[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("items_at_once", [1000, 60])
def test_documents_equal_a_plain_loop(spark, tiny_dir, monkeypatch, items_at_once):
    monkeypatch.setattr(lexical_search, "ITEMS", items_at_once)
    docs, items = (spark.read.parquet(f"{tiny_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = plain([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.collect()])
    assert sorted(map(tuple, rank_documents(docs, items).collect()), key=str) == expected


def test_ties_nulls_and_many_balls(spark):
    # Invented: thousands of short texts with many equal scores.
    docs = [(i, f"word{i % 7} thing {'rare' * (i % 501 == 3)} x{i}") for i in range(9000, 0, -1)]
    docs += [(None, "word1 rare rare"), (5, None), (6, ""), (7, "..."), (7, "rare é")]
    items = [(1, "Rare WORD3"), (2, "nothing here"), (3, None), (4, "É x77 x78"), (5, "word1, thing")]
    frames = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as rank"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, rank_documents(*frames).collect()), key=str) == plain(docs, items)
    assert rank_documents(frames[0].where("false"), frames[1]).count() == 0
    assert rank_documents(frames[0], frames[1].where("false")).count() == 0
