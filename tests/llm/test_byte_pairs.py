"""Byte-level BPE against the public library, on texts invented for the test."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken

from ledgercube.llm.byte_pairs import BytePairs, encode_documents
from ledgercube.llm.jobs import token_encoding

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "  a", "we'll've 'dont' ''s it's\t's", "\n\n x\r\n", "1²Ⅷ3 x_y", "漢字🙂é" * 30, "a" * 5000, "the" * 900, "ab" * 77 + " end"]


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def vocabulary(request):
    return BytePairs.load(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def library(vocabulary):
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_equals_the_library(vocabulary):
    pick = random.Random(3)
    signs = ["abc", "thersand", " \n\t", "éñßü漢字", "0123²", "-=_*", "'strvemld \"", "'l1 é\x00"]
    texts = ODD + ["".join(pick.choices(pick.choice(signs), k=pick.choice([1, 9, 40, 70, 300]))) for _ in range(3000)]
    ids, at = vocabulary.encode(pa.array(texts, pa.string()))
    plain = library(vocabulary)
    for i, text in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == plain.encode_ordinary(text or ""), text


def test_joins_from_single_bytes_equal_one_merge(vocabulary):
    for text in ("antidisestablishmentarianism", "aaaaaaaaaaaaaaa", "thethethethe", "----====----"):
        parts = [vocabulary.merge(bytes([b])) for b in text.encode()]
        while len(parts) > 1:
            parts = [vocabulary.join(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        assert parts[0] == vocabulary.merge(text.encode())


def test_columns_pass_and_texts_come_back(spark, vocabulary):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, decoded string")
    rows = encode_documents(docs, vocabulary).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in rows} == {i: t or "" for i, t in enumerate(ODD)}
    assert encode_documents(docs.where("false"), vocabulary).count() == 0


def test_documents_have_the_digests_of_the_library(spark, tiny_dir):
    folder = os.environ["TOKENIZER_DIR"]
    plain = library(BytePairs.load(os.path.join(folder, "byte_bpe_multi_50k.tiktoken")))
    texts = dict(map(tuple, spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text").collect()))
    for row in token_encoding(spark, tiny_dir).collect():
        text = texts.pop(row["doc_id"]) or ""
        ids = plain.encode_ordinary(text)
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), hashlib.sha256(packed).hexdigest())
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert not texts
