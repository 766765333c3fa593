"""Exact search for the vectors with the greatest inner products.

Adding one component to every vector, so that all are equally long, turns the
greatest inner product into the least distance.  Vectors are then keyed by
their nearest pivot and their distance to it, sorted by that key, and cut into
blocks: thin rings around a pivot.  A query's best scores within its own block
bound the distance of anything better, and by the triangle inequality only
rings that this bound reaches are compared.  Blocks of queries meet blocks of
vectors, so no task holds more than two blocks.

Vectors that are null or hold null or non-finite components take no part;
shorter vectors count as filled with zeros.  A vector is no neighbour of a query
with its own id.  Equal scores rank the smaller id first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercube.session import new_work_dir

PIVOTS = 32
BLOCK, QUERY_BLOCK = 1024, 256

_KEYED = "id long, is_query boolean, pivot long, distance double, vector binary"
_BLOCK = "block long, pivot long, low double, high double, ids binary, vectors binary, queries binary, bounds binary"
_QUERIES = "queries long, reach double, near array<double>, far array<double>, query_ids binary, query_vectors binary, query_bounds binary"


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, width)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where every sum fits into it."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**52 else a @ b.T


def _block_id(number: int) -> int:
    return (TaskContext.get().partitionId() << 32) + number


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Sorted rows in runs of at most ``size``."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        rest.append(batch)
        while sum(x.num_rows for x in rest) >= size:
            whole = pa.Table.from_batches(rest)
            yield whole.slice(0, size)
            rest = whole.slice(size).to_batches()
    if sum(x.num_rows for x in rest):
        yield pa.Table.from_batches(rest)


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "vector"
) -> DataFrame:
    """The ``k`` greatest inner products of every vector where ``is_query``
    holds with all other vectors, as query_id, rank, vec_id, score.

    ``vector_column`` holds integers.  The index and the queries are written
    below the session's shared folder, where they survive lost executors.
    """
    spark = vectors.sparkSession
    base = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.col(vector_column).cast("array<bigint>").alias("vector"),
    ).where("id is not null and vector is not null and not exists(vector, x -> x is null)")
    square = "aggregate(vector, 0D, (s, x) -> s + cast(x as double) * x)"
    width, longest = base.agg(F.max(F.size("vector")), F.max(F.expr(square))).first()
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    chosen = base.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").collect()
    pivots = np.array([list(r[0]) + [0] * (width - len(r[0])) for r in chosen], float)
    lift = np.sqrt(np.maximum(longest - (pivots**2).sum(1), 0))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            v = np.zeros((batch.num_rows, width), np.int64)
            sizes = np.asarray(lists.value_lengths())
            v[np.arange(width) < sizes[:, None]] = np.asarray(lists.flatten())
            own = np.sqrt(np.maximum(longest - (v.astype(float) ** 2).sum(1), 0))
            square = 2 * longest - 2 * (v @ pivots.T + own[:, None] * lift)
            nearest = square.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("is_query"), pa.array(nearest),
                 pa.array(np.sqrt(np.maximum(square.min(1), 0))), pa.array([row.tobytes() for row in v], pa.binary())],
                ["id", "is_query", "pivot", "distance", "vector"],
            )

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for run in _cut(batches, BLOCK):
            pivot = run["pivot"].to_numpy()
            for part in np.split(np.arange(len(pivot)), np.flatnonzero(np.diff(pivot)) + 1):
                rows = run.slice(part[0], len(part))
                ids, v = rows["id"].to_numpy(), _rows(rows["vector"], width)
                asked = np.flatnonzero(rows["is_query"].to_numpy())
                score = np.where(ids[asked][:, None] == ids, np.iinfo(np.int64).min, products(v[asked], v))
                bound = np.sort(score, 1)[:, -k] if len(ids) > k else np.full(len(asked), np.iinfo(np.int64).min)
                distance = rows["distance"].to_numpy()
                yield pa.RecordBatch.from_pylist([{
                    "block": _block_id(number), "pivot": int(pivot[part[0]]), "low": distance[0], "high": distance[-1],
                    "ids": ids.tobytes(), "vectors": v.tobytes(), "queries": asked.tobytes(), "bounds": bound.tobytes(),
                }])
                number += 1

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                asked = np.frombuffer(r["queries"], np.int64)
                v = np.frombuffer(r["vectors"], np.int64).reshape(-1, width)[asked]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(r["ids"], np.int64)[asked]), pa.array(np.frombuffer(r["bounds"], np.int64)),
                     pa.array(np.full(len(asked), r["pivot"], np.int64)), pa.array(np.full(len(asked), r["low"])),
                     pa.array([row.tobytes() for row in v], pa.binary())],
                    ["id", "bound", "pivot", "low", "vector"],
                )

    def block_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, run in enumerate(_cut(batches, QUERY_BLOCK)):
            v, bound = _rows(run["vector"], width), run["bound"].to_numpy()
            square = (v.astype(float) ** 2).sum(1)
            known = bound > np.iinfo(np.int64).min
            reach = np.sqrt(np.maximum(square + longest - 2 * np.where(known, bound, 0.0), 0))
            to_pivot = np.sqrt(np.maximum(square[:, None] + longest - 2 * (v @ pivots.T), 0))
            yield pa.RecordBatch.from_pylist([{
                "queries": _block_id(number), "reach": float(np.where(known, reach, np.inf).max()) * (1 + 1e-9) + 1e-3,
                "near": to_pivot.min(0).tolist(), "far": to_pivot.max(0).tolist(),
                "query_ids": run["id"].to_numpy().tobytes(), "query_vectors": v.tobytes(), "query_bounds": bound.tobytes(),
            }])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, query_ids = (np.frombuffer(r[x], np.int64) for x in ("ids", "query_ids"))
                score = products(*(np.frombuffer(r[x], np.int64).reshape(-1, width) for x in ("query_vectors", "vectors")))
                good = (score >= np.frombuffer(r["query_bounds"], np.int64)[:, None]) & (query_ids[:, None] != ids)
                q, x = np.nonzero(good)
                order = np.lexsort((ids[x], -score[q, x], q))
                q, x = q[order], x[order]
                first = np.searchsorted(q, q)
                best = np.arange(len(q)) - first < k
                q, x = q[best], x[best]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[q]), pa.array(ids[x]), pa.array(score[q, x])], ["query_id", "vec_id", "score"]
                )

    folder = new_work_dir(spark, "vector-search")
    sorted_rows = base.mapInArrow(key, _KEYED).repartitionByRange("pivot", "distance", "id")
    sorted_rows.sortWithinPartitions("pivot", "distance", "id").mapInArrow(block, _BLOCK).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    asked = blocks.mapInArrow(unpack, "id long, bound long, pivot long, low double, vector binary")
    asked = asked.repartitionByRange("pivot", "low", "id").sortWithinPartitions("pivot", "low", "id")
    asked.mapInArrow(block_queries, _QUERIES).write.parquet(f"{folder}/queries")
    queries = spark.read.parquet(f"{folder}/queries")

    rings = queries.select("queries", "reach", F.posexplode(F.arrays_zip("near", "far")).alias("pivot", "ring"))
    reached = rings.join(blocks.select("block", "pivot", "low", "high"), "pivot").where(
        "low <= ring.far + reach and high >= ring.near - reach"
    )
    both = reached.select("queries", "block").join(queries.drop("reach", "near", "far"), "queries").join(
        blocks.select("block", "ids", "vectors"), "block"
    )
    found = both.mapInArrow(compare, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
