"""Collocations against a plain count over small invented texts."""

import re
from collections import Counter

import pytest

from ledgercube.llm.phrases import collocations

# Invented for the test: repeated rows, nulls, empty texts, blanks and stops of all kinds.
ROWS = [
    (1, "New York  is big. new\tyork is old, NEW YORK is far", "en"),
    (2, "new york is big new york is\nbig new york", "en"),
    (2, "new york is big new york is\nbig new york", "en"),
    (3, None, "en"),
    (4, "", None),
    (5, "à la carte à la carte, à la\x0bmode; ÀLA à  la Carte", None),
    (None, "à la carte of a of a of a of a : a of", "fr"),
    (7, "x " * 50 + "y", "fr"),
    (8, "... ,, \t", "de"),
]


def plain(rows, least, absorbed, top):
    counts, words = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for n in (1, 2, 3):
                counts.update((lang, tuple(w[i : i + n])) for i in range(len(w) - n + 1))
    found = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    out = []
    for (lang, p), a in found.items():
        inside = any(
            other == lang and len(q) > len(p) and 100 * b >= absorbed * a
            and any(q[i : i + len(p)] == p for i in range(len(q))) for (other, q), b in found.items())
        if not inside:
            cuts = []
            for k in range(1, len(p)):
                l, r = counts[lang, p[:k]], counts[lang, p[k:]]
                cuts.append((1_000_000 * a * a // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            out.append((lang, -score, -a, " ".join(p).encode(), l, r))
    out.sort()
    rank, result = Counter(), []
    for lang, score, a, phrase, l, r in out:
        rank[lang] += 1
        if rank[lang] <= top:
            result.append((lang, rank[lang], phrase.decode(), -a, l, r, words[lang], -score))
    return result


@pytest.mark.parametrize("hash_bits", [64, 6])
def test_equals_a_plain_count(spark, hash_bits):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string").selectExpr("*", "1 as n", "'x' as phrase", "2 as f")
    found = collocations(docs, least=2, top=5, hash_bits=hash_bits)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain(ROWS, 2, 50, 5))


def test_documents_equal_a_plain_count(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text", "lang").collect()]
    assert sorted(map(tuple, collocations(docs).collect())) == sorted(plain(rows, 10, 50, 2000))


def test_no_rows_without_texts(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
