"""Find benchmark items in training documents, edited copies included.

Runs of three words that a document shares with the benchmark mark a passage.
Two shared runs join a passage to an item (one, if the item has no more), however
common they are, and Smith-Waterman alignment of the words scores each pair: the share of the
greatest score that an exact copy of the item would reach.  Pairs with too few
words in common to reach ``LEAST`` are not aligned.

Which runs the benchmark has reaches the tasks as a bitmap of fixed size, so a
larger benchmark only lets more passages through to the join.  Null and empty
texts, and items of fewer than three words, match nothing.  Documents that repeat a
doc_id, or have none, are looked through one by one; a leak counts for their id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercube.llm.words import PUNCTUATION, chunks, hash_words, shingles
from ledgercube.session import new_work_dir

SEED_WORDS = 3
BITS = 23
#: Words between two shared runs that still belong to one passage, and words
#: taken along on either side of a passage.
GAP, MARGIN = 30, 20
MATCH, MISMATCH, SPACE = 2, -1, -1
LEAST = 0.4


def alignment(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """The Smith-Waterman score of two word sequences, and where in ``a`` the
    best alignment ends."""
    place = np.arange(len(a) + 1) * -SPACE
    row, best, end = np.zeros(len(a) + 1, np.int64), 0, 0
    for word in b:
        new = np.zeros(len(a) + 1, np.int64)
        new[1:] = np.maximum(np.maximum(row[:-1] + np.where(a == word, MATCH, MISMATCH), row[1:] + SPACE), 0)
        row = np.maximum.accumulate(new + place) - place
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, at = hash_words(batch.column("text").cast(pa.string()), PUNCTUATION)
        runs, runs_at = shingles(words, at, SEED_WORDS)
        long = np.diff(at) >= SEED_WORDS
        split = lambda values, cuts: [values[x:y].view(np.int64) if ok else [] for x, y, ok in zip(cuts, cuts[1:], long)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), pa.array(split(words, at), pa.list_(pa.int64())),
             pa.array(split(runs, runs_at), pa.list_(pa.int64()))], ["item_id", "item_words", "seeds"])


def _passages(bitmap: np.ndarray):
    """Passages with runs in ``bitmap``: 1 for any run of an item, 2 for its only run."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, words_out, seeds_out = [], [], [], []
            for row, part in chunks(batch.column("text")):
                words, at = hash_words(part, PUNCTUATION)
                runs, runs_at = shingles(words, at, SEED_WORDS)
                marks = bitmap[(runs & np.uint64((1 << BITS) - 1)).astype(np.int64)]
                hits = np.flatnonzero(marks)
                owner = np.searchsorted(runs_at, hits, "right") - 1
                place = hits - runs_at[owner]
                cuts = np.flatnonzero((np.diff(owner) != 0) | (np.diff(place) > GAP)) + 1
                for group in np.split(np.arange(len(hits)), cuts):
                    if marks[hits[group]].sum() < 2:
                        continue
                    doc = owner[group[0]]
                    start = max(at[doc], at[doc] + place[group[0]] - MARGIN)
                    end = min(at[doc + 1], at[doc] + place[group[-1]] + SEED_WORDS + MARGIN)
                    ids.append(row + doc)
                    starts.append(start - at[doc])
                    words_out.append(words[start:end].view(np.int64))
                    seeds_out.append(np.unique(runs[hits[group]]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(ids, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(words_out, pa.list_(pa.int64())), pa.array(seeds_out, pa.list_(pa.int64()))],
                ["doc_id", "start", "words", "seeds"])

    return find


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores, ends = [], []
        for a, b in zip(batch.column("words"), batch.column("item_words")):
            a_words, b_words = np.asarray(a.values), np.asarray(b.values)
            possible = np.isin(b_words, a_words).sum() >= LEAST * len(b_words)
            score, end = alignment(a_words, b_words) if possible else (0, 0)
            scores.append(score / (MATCH * len(b.values)))
            ends.append(end)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), pa.array(scores, pa.float64()),
             pa.array(np.asarray(batch.column("start")) + np.array(ends, np.int64), pa.int64())],
            ["doc_id", "item_id", "similarity", "end_word"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, similarity (of at least ``LEAST``) and end_word, where
    the copy ends, for every document and benchmark item that it holds."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "decontaminate")
    benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null").mapInArrow(
        _items, "item_id long, item_words array<bigint>, seeds array<bigint>").write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    items.select("item_id", F.explode("seeds").alias("seed"), F.least(F.lit(2), F.size("seeds")).alias("needed")).distinct(
    ).write.parquet(f"{folder}/seeds")
    seeds = spark.read.parquet(f"{folder}/seeds")
    marks = seeds.groupBy(F.col("seed").bitwiseAND((1 << BITS) - 1).alias("bit")).agg(F.min("needed").alias("needed")).toArrow()
    bitmap = np.zeros(1 << BITS, np.uint8)
    bitmap[marks["bit"].to_numpy()] = 3 - marks["needed"].to_numpy()
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _passages(bitmap), "doc_id long, start long, words array<bigint>, seeds array<bigint>",
    ).withColumn("passage", F.monotonically_increasing_id()).write.parquet(f"{folder}/passages")
    passages = spark.read.parquet(f"{folder}/passages")

    found = passages.select("passage", F.explode("seeds").alias("seed"))
    pairs = found.join(seeds, "seed").groupBy("passage", "item_id").agg(
        F.count("*").alias("shared"), F.min("needed").alias("needed")).where("shared >= needed")
    both = pairs.join(passages.drop("seeds"), "passage").join(items.select("item_id", "item_words"), "item_id")
    aligned = both.select("doc_id", "item_id", "start", "words", "item_words").mapInArrow(
        _align, "doc_id long, item_id long, similarity double, end_word long")
    return aligned.where(F.col("similarity") >= LEAST).groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"), F.max_by("end_word", "similarity").alias("end_word"))
