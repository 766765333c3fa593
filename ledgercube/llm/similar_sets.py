"""Find all documents whose word shingles overlap by a given Jaccard similarity.

The universe of shingles is parted by hash into segments.  Two sets that are
similar differ in few shingles, so by the pigeonhole principle most of their
segments are equal.  Sets are banded by size, as the number of differences
allowed grows with it.  A set's rarest equal segments propose partners, and the
shingles themselves decide.

How many equal segments a partner needs is known for every set, which rules out
sets that merely share a common passage.  Small sets, and those whose shingles
fall into too few segments, use each shingle as a segment.

Equal sets count as one.  A large bucket of sets with an equal segment is never
expanded into pairs.  Its members are first compared with one of them; those not
linked to it are compared with another one, for a fixed number of rounds.  What
is then still in different groups is compared pair by pair in buckets of up to
``FEW`` members, and in larger ones by sketches in blocks of bounded size, which
yield only the few pairs that may be links.  No link that connects two groups is lost.

Null and empty texts have no shingles and stay alone.  Sets are told apart by a
64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercube.llm.components import connected_components
from ledgercube.llm.words import chunks, hash_words, mix, shingles
from ledgercube.session import new_work_dir

WORDS = 5
#: Least similarity as a fraction: 100 * intersection >= 75 * union.
SHARED, OF = 75, 100
#: Sets below this size use every shingle as a segment; then sizes double.
SMALL = 64
#: Segments per shingle of a band's smallest set.
DENSITY = 0.85
#: How often the members of a bucket that are still apart are compared with one of them.
ROUNDS = 3
#: Buckets up to this size yield the pairs of their members that are still apart,
#: fewer than half as many for each member.
FEW = 16
#: Bytes of text whose segments are looked through together.
PART_BYTES = 16 << 20
#: Segments packed at once, so that memory doesn't grow with the texts of a batch.
PACKED = 1 << 18
#: Bytes of sketches in a block, and of sketches compared at once.
BLOCK_BYTES, COMPARED_BYTES = 1 << 16, 1 << 24


def sets_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The sorted distinct shingles of each text, with its row."""
    for row, part in chunks(texts):
        runs, at = shingles(*hash_words(part), WORDS)
        for i in range(len(part)):
            yield row + i, np.unique(runs[at[i] : at[i + 1]])


def set_id(tokens: np.ndarray) -> int:
    return int(mix(np.array([mix(tokens + np.uint64(11)).sum(dtype=np.uint64) + np.uint64(len(tokens))])).view(np.int64)[0])


def allowed_differences(size: int, partner: int | None = None) -> int:
    """The most shingles in which a set differs from a similar one of size
    ``partner``, or of any size."""
    if partner is None:
        partner = size * OF // SHARED
    return (OF - SHARED) * (size + partner) // (OF + SHARED)


def sketch(tokens: np.ndarray) -> np.ndarray:
    """A byte for each of as many cells as there are shingles, rounded up to a
    power of two: the sum of a byte of every shingle in the cell.  Each shingle
    in which two sets differ changes one cell at most."""
    cells = np.zeros(1 << max(3, (len(tokens) - 1).bit_length()), np.uint8)
    np.add.at(cells, (tokens % np.uint64(len(cells))).astype(np.int64), (mix(tokens) >> np.uint64(56)).astype(np.uint8) | np.uint8(1))
    return cells


def segments(tokens: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each size band that a set may meet partners in: the band, the least
    number of segments that any partner shares, and the segments' hashes."""
    size = len(tokens)
    if size * SHARED < SMALL * OF:
        yield 0, max(1, size - allowed_differences(size)), mix(tokens)
    band, start = 1, SMALL
    while start <= size:
        if size * SHARED < 2 * start * OF:
            count = int(start * DENSITY)
            place = mix(tokens + np.uint64(band))
            sums = np.zeros(count, np.uint64)
            np.add.at(sums, (place % np.uint64(count)).astype(np.int64), place)
            filled = np.flatnonzero(sums)
            found = mix(sums[filled] + filled.astype(np.uint64))
            # Sets beyond the band's own sizes meet smaller partners here.
            least = len(filled) - allowed_differences(size, None if size < 2 * start else 2 * start - 1)
            if least < 1:
                found = np.concatenate([found, mix(tokens)])
            yield band, max(1, least), found
        band, start = band + 1, 2 * start


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids, needs = [], [], []
        for _, tokens in sets_of(batch.column("text")):
            sizes.append(len(tokens))
            ids.append(set_id(tokens))
            needs.append([band << 32 | least for band, least, _ in segments(tokens)] if len(tokens) else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(needs, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_id", "needs"],
        )


def _sign(parts: int):
    """Segment hashes packed for each part of their range: 27 bits of hash and
    5 of band each, beside the set that they belong to."""

    def packed(hashes: list[np.ndarray], owners: list[np.ndarray]) -> pa.RecordBatch:
        h, o = np.concatenate(hashes), np.concatenate(owners)
        part = (h >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        h, o, cuts = h[order].astype(np.uint32), o[order], np.searchsorted(part[order], np.arange(parts + 1))
        filled = [i for i in range(parts) if cuts[i] < cuts[i + 1]]
        return pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int64()), pa.array([h[cuts[i] : cuts[i + 1]].tobytes() for i in filled], pa.binary()),
             pa.array([o[cuts[i] : cuts[i + 1]].tobytes() for i in filled], pa.binary())],
            ["part", "hashes", "owners"],
        )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, owners, seen, waiting = [], [], set(), 0
            for _, tokens in sets_of(batch.column("text")):
                own = set_id(tokens)
                if len(tokens) and own not in seen:
                    seen.add(own)
                    for band, _, found in segments(tokens):
                        hashes.append(found & ~np.uint64(31) | np.uint64(band))
                        owners.append(np.full(len(found), own, np.int64))
                        waiting += len(found)
                if waiting >= PACKED:
                    yield packed(hashes, owners)
                    hashes, owners, waiting = [], [], 0
            if hashes:
                yield packed(hashes, owners)

    return sign


def _repeated(group: pa.Table) -> pa.Table:
    """The segments of one part of the range that several sets have."""
    h = np.frombuffer(b"".join(group["hashes"].to_pylist()), np.uint32)
    o = np.frombuffer(b"".join(group["owners"].to_pylist()), np.int64)
    order = np.lexsort((o, h))
    h, o = h[order], o[order]
    new = np.concatenate([[True], (h[1:] != h[:-1]) | (o[1:] != o[:-1])])
    h, o = h[new], o[new]
    _, place, count = np.unique(h, return_inverse=True, return_counts=True)
    several = count[place] > 1
    part = group["part"][0].as_py()
    return pa.table({
        "set_id": o[several], "band": (h[several] & 31).astype(np.int64), "n": count[place][several].astype(np.int64),
        "segment": h[several].astype(np.int64) | part << 32,
    })


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [tokens for _, tokens in sets_of(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([set_id(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary()),
             pa.array([sketch(x).tobytes() for x in sets], pa.binary()), pa.array([len(x) for x in sets], pa.int64())],
            ["set_id", "tokens", "sketch", "size"],
        )


def _may_be_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose sketches differ in more cells than similar sets can."""
    for batch in batches:
        keep = []
        for left, right, n, m in zip(*(batch.column(i) for i in range(2, 6))):
            p, q = (np.frombuffer(v.as_buffer(), np.uint8) for v in (left, right))
            while len(p) != len(q):  # halves of the finer one add up to the coarser
                p, q = (p, q) if len(p) > len(q) else (q, p)
                p = p[: len(p) // 2] + p[len(p) // 2 :]
            keep.append(int((p != q).sum()) <= allowed_differences(n.as_py(), m.as_py()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _folded(sketches: pa.Array, cells: int) -> np.ndarray:
    found = [np.frombuffer(x.as_buffer(), np.uint8) for x in sketches]
    return np.stack([x.reshape(-1, cells).sum(0, dtype=np.uint8) for x in found])


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs between two blocks that are not connected and, by their
    sketches, may be similar."""
    for batch in batches:
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for left, right in zip(batch.column("left"), batch.column("right")):
            sides = [left.values, right.values]
            ids, names, sizes = ([np.asarray(x.field(c)) for x in sides] for c in ("set_id", "name", "size"))
            cells = min(len(s.as_buffer()) for x in sides for s in x.field("sketch"))
            p, q = (_folded(x.field("sketch"), cells) for x in sides)
            rows = max(1, COMPARED_BYTES // q.size)
            for start in range(0, len(p), rows):
                part = slice(start, start + rows)
                apart = (names[0][part, None] != names[1]) & (
                    (p[part, None] != q).sum(2) <= allowed_differences(sizes[0][part, None], sizes[1]))
                x, y = np.nonzero(apart)
                a.append(ids[0][part][x])
                b.append(ids[1][y])
        a, b = np.concatenate(a), np.concatenate(b)
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, x, y = (batch.column(i) for i in range(4))
        keep = []
        for left, right in zip(x, y):
            p, q = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
            both = np.concatenate([p, q])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(OF * shared >= SHARED * (len(both) - shared))
        yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, and component_id (the smallest doc_id reachable over
    links) of every row."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "similar-sets")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = written(
        texts.mapInArrow(_describe, "doc_id long, n_shingles long, set_id long, needs array<bigint>"), "documents"
    )
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    hits = (
        texts.select("text").mapInArrow(_sign(parts), "part long, hashes binary, owners binary")
        .groupBy("part").applyInArrow(_repeated, "set_id long, band long, n long, segment long")
    )
    needs = described.select("set_id", F.explode("needs").alias("need")).distinct().selectExpr(
        "set_id", "shiftright(need, 32) as band", "cast(need & 4294967295 as int) as least"
    )
    # Any partner shares at least `least` segments, so one of the rarest is among them.
    rarest = (
        hits.groupBy("set_id", "band").agg(F.sum("n").alias("weight"), F.sort_array(F.collect_list(F.struct("n", "segment"))).alias("found"))
        .join(needs, ["set_id", "band"]).where("size(found) >= least")
        .select("set_id", "weight", F.explode(F.expr("slice(found, 1, size(found) - least + 1)")).alias("x"))
        .select("set_id", "weight", F.col("x.segment").alias("segment"))
    )
    members = written(rarest, "members")
    # Buckets with the same members need only be looked at once.
    alike = members.groupBy("segment").agg(
        F.count("*").alias("n"), F.expr("bit_xor(xxhash64(set_id))").alias("x"), F.expr("bit_xor(xxhash64(set_id, 1))").alias("y")
    ).where("n > 1").groupBy("n", "x", "y").agg(F.min("segment").alias("segment"))
    buckets = written(members.join(written(alike.select("segment"), "buckets"), "segment"), "members-0")

    wanted = written(described.join(buckets.select("set_id").distinct(), "set_id").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("size")), "wanted")
    sets = written(
        texts.join(wanted.select("doc_id"), "doc_id").select("text").mapInArrow(_tokens, "set_id long, tokens binary, sketch binary, size long")
        .dropDuplicates(["set_id"]), "sets",
    )
    def checked(pairs: DataFrame, check, columns: tuple[str, ...], name: str) -> DataFrame:
        # Only the sets that occur in a pair are shuffled, each once for both sides.
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        own = sets.select("set_id", *columns).join(wanted, "set_id", "left_semi")
        left, right = (own.select(F.col("set_id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in columns)) for x in "ab")
        both = pairs.join(left, "a").join(right, "b").select("a", "b", *(f"{c}_{x}" for c in columns for x in "ab"))
        return written(both.mapInArrow(check, "a long, b long"), name)

    def named(df: DataFrame, column: str, names: DataFrame, name: str) -> DataFrame:
        """Add the group of an id; one without links is a group of its own."""
        return df.join(names.select(F.col("id").alias(column), F.col("component").alias(name)), column, "left").withColumn(
            name, F.coalesce(name, column))

    links, apart, first, compared = None, buckets, None, None
    for step in range(ROUNDS):
        # The member whose segments most others have, as an original among its edited copies.
        pivots = written(apart.groupBy("segment").agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("pivot")), f"pivots-{step}")
        first = first or pivots
        beside = apart.join(pivots, "segment").where("set_id <> pivot").withColumns({
            "a": F.least("set_id", "pivot"), "b": F.greatest("set_id", "pivot")})
        pairs = written(beside.select("a", "b").distinct(), f"pairs-{step}")
        compared = pairs if compared is None else compared.union(pairs)
        found = checked(pairs, _may_be_similar, ("sketch", "size"), f"candidates-{step}")
        found = checked(found, _verify, ("tokens",), f"links-{step}")
        links = found if links is None else links.union(found)
        if step + 1 < ROUNDS:
            apart = written(beside.join(found, ["a", "b"], "left_anti").select("segment", "set_id", "weight"), f"apart-{step}")
    names = connected_components(links, f"{folder}/groups")

    # Between groups that different pivots gathered.
    heads = named(first, "pivot", names, "head").select("segment", "head")
    members = named(buckets.select("segment", "set_id"), "set_id", names, "name").join(heads, "segment").withColumn(
        "outside", F.col("name") != F.col("head"))
    members = written(members.select("segment", "set_id", "name", "outside"), "beside")
    mixed = members.groupBy("segment").agg(F.count("*").alias("n"), F.max("outside").alias("mixed")).where("mixed")
    members = written(members.join(mixed.select("segment", "n"), "segment"), "mixed")
    few = members.where(F.col("n") <= FEW).join(wanted.select("set_id", "size"), "set_id").groupBy("segment").agg(
        F.collect_list(F.struct("set_id", "name", "size")).alias("members"))
    few = few.select("members", F.explode("members").alias("p")).select("p", F.explode("members").alias("q")).where(
        f"""p.set_id < q.set_id and p.name <> q.name
        and {SHARED} * greatest(p.size, q.size) <= {OF} * least(p.size, q.size)""")
    few = written(few.selectExpr("p.set_id as a", "q.set_id as b").distinct().join(compared, ["a", "b"], "left_anti"), "few")
    few = checked(few, _may_be_similar, ("sketch", "size"), "few-candidates")

    # Similar sets are of the same or of neighbouring size classes.
    members = members.where(F.col("n") > FEW).join(sets.select("set_id", "size", "sketch"), "set_id")
    members = written(members.withColumn("class", F.floor(F.log("size") / float(np.log(1.001 * OF / SHARED)))), "apart")
    group = ["segment", "class", "outside"]
    blocks = members.groupBy(group).agg(F.ceil(F.sum(F.length("sketch")) / BLOCK_BYTES).alias("blocks"))
    blocks = members.join(blocks, group).groupBy(*group, F.expr("pmod(xxhash64(set_id), blocks)").alias("block")).agg(
        F.collect_list(F.struct("set_id", "name", "size", "sketch")).alias("members"))
    blocks = written(blocks, "blocks")
    p, q = blocks.alias("p"), blocks.alias("q")
    both = p.join(q, F.expr("""p.segment = q.segment and (p.outside or q.outside) and (q.class = p.class + 1
        or q.class = p.class and struct(p.outside, p.block) <= struct(q.outside, q.block))"""))
    pairs = both.select(F.col("p.members").alias("left"), F.col("q.members").alias("right")).mapInArrow(
        _compare_blocks, "a long, b long").union(few).distinct()
    more = checked(written(pairs, "candidates"), _verify, ("tokens",), "links")
    # These links join whole groups, so the second search goes over groups only.
    more = named(named(more, "a", names, "x"), "b", names, "y").select(F.col("x").alias("a"), F.col("y").alias("b"))
    joined = connected_components(more, f"{folder}/components")

    grouped = named(named(described, "set_id", names, "group"), "group", joined, "component")
    smallest = written(
        grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")), "smallest")
    grouped = grouped.withColumn("component", F.when(F.col("n_shingles") > 0, F.col("component")))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
