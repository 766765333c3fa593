"""Rank all documents for each item of a benchmark, exactly.

A document's score for an item is a sum over the item's terms: the term's weight,
which is greater for terms in few documents, times how much of the document the
term makes up.  So it is an inner product of sparse vectors, and only terms of
the items matter.

Every task builds ball trees over blocks of its documents.  A ball's centroid and
radius bound the score of all documents in it.  Each item visits the balls with
the highest bounds first, and stops once no bound reaches the last of its best
documents so far; the documents of a leaf are scored in whole numbers.  Bounds are
rounded up, so no document is lost.  Only the best of each task are shuffled.

Items are searched for in blocks of bounded size, each with one pass over the
documents.  Terms are told apart by a 64-bit hash.  Null and empty texts have no
terms, match nothing and don't count; items without a match have no rows.  Rows
that repeat a doc_id are ranked one by one, and a null doc_id comes last among
equal scores.  Items that repeat an item_id are one item.  Other columns are
ignored.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercube.llm.words import PUNCTUATION, chunks, hash_words, mix
from ledgercube.session import new_work_dir

#: Items searched for with one pass over the documents.
ITEMS = 1000
#: Leaves of a tree, as a power of two, and documents in each.
DEPTH, LEAF = 7, 64
#: Directions by which documents are parted into balls.
DIRECTIONS = 16


class Queries:
    """The terms of some items, numbered, and the items by term number."""

    def __init__(self, items: pa.Table) -> None:
        hashes, at = hash_words(items["text"].cast(pa.string()).combine_chunks(), PUNCTUATION)
        self.ids = items["item_id"].to_pylist()
        self.terms, place = np.unique(hashes, return_inverse=True)
        self.items = [np.unique(place[s:e]) for s, e in zip(at, at[1:])]
        self.weights = np.zeros(len(self.terms), np.int64)

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and number of occurrences of every term in the texts, and
        the number of all words of each text."""
        hashes, at = hash_words(texts, PUNCTUATION)
        place = np.minimum(np.searchsorted(self.terms, hashes), max(len(self.terms) - 1, 0))
        known = np.flatnonzero(self.terms[place] == hashes) if len(self.terms) else np.empty(0, np.int64)
        owner = np.searchsorted(at, known, "right") - 1
        both, times = np.unique(owner * max(len(self.terms), 1) + place[known], return_counts=True)
        return *np.divmod(both, max(len(self.terms), 1)), times, np.diff(at)


class BallTree:
    """Documents as sparse vectors, in a balanced tree of balls.

    ``docs``, ``terms`` and ``values`` hold one entry for each term of a document.
    """

    def __init__(self, count: int, docs: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int) -> None:
        self.depth = min(DEPTH, max(0, int(np.ceil(np.log2(max(count, 1) / LEAF)))))
        # Part the documents by halves, each time along another direction.
        signs = (mix(np.arange(n_terms, dtype=np.uint64)[:, None] * np.uint64(DIRECTIONS) + np.arange(DIRECTIONS, dtype=np.uint64)) & np.uint64(1)) * 2.0 - 1
        lines = np.stack([np.bincount(docs, values * signs[terms, i], count) for i in range(DIRECTIONS)])
        order, cuts = np.arange(count), np.array([0, count])
        for _ in range(self.depth):
            for s, e in zip(cuts, cuts[1:]):
                part = order[s:e]
                order[s:e] = part[np.argsort(lines[lines[:, part].var(1).argmax(), part], kind="stable")] if e > s else part
            cuts = np.sort(np.concatenate([cuts, (cuts[1:] + cuts[:-1]) // 2]))
        self.order, self.cuts = order, cuts
        place = np.empty(count, np.int64)
        place[order] = np.arange(count)
        by_place = np.argsort(place[docs], kind="stable")
        self.docs, self.terms, self.values = place[docs][by_place], terms[by_place], values[by_place]
        self.starts = np.searchsorted(self.docs, cuts)
        # Nodes are numbered as in a heap: the children of i are 2i+1 and 2i+2.
        leaf = np.searchsorted(cuts, self.docs, "right") - 1
        sizes = np.diff(cuts)
        sums = np.bincount(leaf * n_terms + self.terms, self.values, len(sizes) * n_terms).reshape(len(sizes), n_terms)
        squares = np.bincount(self.docs, self.values.astype(float) ** 2, count)
        centroids, radii = [], []
        while True:
            centre = sums / np.maximum(sizes, 1)[:, None]
            ball = leaf >> (self.depth - int(np.log2(len(sizes))))
            inner = np.bincount(self.docs, self.values * centre[ball, self.terms], count)
            balls = np.repeat(np.arange(len(sizes)), sizes)
            distance = squares - 2 * inner + (centre**2).sum(1)[balls] + 1e-9 * squares
            radius = np.zeros(len(sizes))
            np.maximum.at(radius, balls, np.sqrt(np.maximum(distance, 0)))
            centroids.append(centre)
            radii.append(radius)
            if len(sizes) == 1:
                break
            sums, sizes = sums[::2] + sums[1::2], sizes[::2] + sizes[1::2]
        self.centroids, self.radii = np.concatenate(centroids[::-1]), np.concatenate(radii[::-1])

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """No document of a ball has a greater sum over the query's terms."""
        centre = self.centroids[:, query].sum(1)
        return (centre + np.sqrt(len(query)) * self.radii) * (1 + 1e-9) + 1

    def search(self, query: np.ndarray, top: int, best: list[tuple[int, int, int]], ids: np.ndarray) -> None:
        """Push better documents into ``best``, a heap of (score, -doc_id, no null)."""
        bounds = self.bounds(query)
        inner = (1 << self.depth) - 1
        asked = np.zeros(self.centroids.shape[1], bool)
        asked[query] = True
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            if -bound < (best[0][0] if len(best) == top else 1):
                return
            if node < inner:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(heap, (-bounds[child], child))
                continue
            start, end = self.starts[node - inner], self.starts[node - inner + 1]
            first = self.cuts[node - inner]
            scores = np.zeros(self.cuts[node - inner + 1] - first, np.int64)
            found = start + np.flatnonzero(asked[self.terms[start:end]])
            np.add.at(scores, self.docs[found] - first, self.values[found])
            least = best[0][0] if len(best) == top else 1
            for i in np.flatnonzero(scores >= max(least, 1)).tolist():
                entry = (int(scores[i]), *ids[self.order[first + i]])
                if len(best) < top:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)


def _statistics(queries: Queries):
    """Documents with a term, words, and documents that hold each of the terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, words, holding = 0, 0, np.zeros(len(queries.terms), np.int64)
        for batch in batches:
            for _, texts in chunks(batch.column("text")):
                _, terms, _, lengths = queries.counts(texts)
                documents, words = documents + int((lengths > 0).sum()), words + int(lengths.sum())
                holding += np.bincount(terms, minlength=len(holding))
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found, [-1, -2])), pa.array(np.append(holding[found], [documents, words]))], ["term", "n"])

    return count


def _search(queries: Queries, documents: int, words: int, top: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in queries.items]
        held, count = [], 0

        def look() -> None:
            docs, terms, values, ids = (np.concatenate([x[i] for x in held]) for i in range(4))
            tree = BallTree(len(ids), docs, terms, values, len(queries.terms))
            named = list(zip((-ids["id"]).tolist(), ids["known"].tolist()))
            for query, heap in zip(queries.items, best):
                if len(query):
                    tree.search(query, top, heap, named)

        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                docs, terms, times, lengths = queries.counts(texts)
                size = 10 + 90 * lengths * documents // max(words, 1)
                values = queries.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * size[docs]))
                own = batch.column("doc_id").slice(row, len(texts))
                ids = np.empty(len(texts), [("id", np.int64), ("known", np.int64)])
                ids["id"], ids["known"] = np.asarray(own.fill_null(np.iinfo(np.int64).max)), np.asarray(own.is_valid())
                held.append((docs + count, terms, values, ids))
                count += len(texts)
                if count >= LEAF << DEPTH:
                    look()
                    held, count = [], 0
        if count:
            look()
        rows = [(item, -doc if known else None, score) for item, heap in zip(queries.ids, best) for score, doc, known in heap]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["item_id", "doc_id", "score"])

    return search


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` documents of each item."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "lexical-search")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    blocks = 1 + items.count() // ITEMS
    for number in range(blocks):
        queries = Queries(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toArrow())
        counts = docs.select("text").mapInArrow(_statistics(queries), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        totals = dict(zip(counts["term"].to_pylist(), counts["n"].to_pylist()))
        documents, words = totals.pop(-1, 0), totals.pop(-2, 0)
        for term, n in totals.items():
            queries.weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
        docs.mapInArrow(_search(queries, documents, words, top), "item_id long, doc_id long, score long").write.mode("append").parquet(folder)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return spark.read.parquet(folder).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")
