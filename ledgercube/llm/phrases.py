"""Mine collocations: phrases whose words stand together more often than their
parts lead one to expect.

Phrases are counted by fingerprint, one length after the other.  Prefix
polynomials hash every run of words, each task adds up equal fingerprints, and a
shuffle sums them, each with a pointer to a text that holds the phrase.  A phrase
is only counted if both phrases one word shorter are frequent; a bitmap of fixed
size tells most of the others apart and never loses one.  Only frequent phrases
are then read from the texts that their pointers name.

A second hash, summed along with the counts, shows where different phrases shared
a fingerprint; those are counted again by their words.

Null texts are empty, and a null group is ``und``.  Repeated rows all count.
Other columns are ignored.  Tables without frequent phrases give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercube.llm.words import chunks, hash_spans, lower_table, mix, text_bytes, word_bounds
from ledgercube.session import new_work_dir

#: Phrases never reach over one of these; words are parted by blanks too.
STOPS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
#: Occurrences that a task holds before it adds them up and passes them on.
HELD = 1 << 21
#: Bytes of text whose phrases are summed together.
PART_BYTES = 16 << 20
#: Bits of the map of frequent phrases, as a power of two.
MAP_BITS = 26

_FIRST, _SECOND = np.random.default_rng(11).integers(1, 2**63, (2, 256), dtype=np.uint64)


class Phrases:
    """The phrases of up to ``longest`` words in some texts, by fingerprint."""

    def __init__(self, texts: pa.Array, groups: np.ndarray, hash_bits: int) -> None:
        self.raw = lower_table()[0][text_bytes(texts)[0]]
        self.starts, self.ends = word_bounds(texts, BLANKS + STOPS)
        self.owner = np.searchsorted(text_bytes(texts)[1], self.starts, "right") - 1
        stop = np.zeros(256, bool)
        stop[list(STOPS)] = True
        # Two words are in one piece if their text and the stops before them are equal.
        self.piece = np.concatenate([[0], np.cumsum(stop[self.raw])])[self.starts] + self.owner
        self.groups = groups.view(np.uint64)
        self.words = [hash_spans(codes[self.raw], self.starts, self.ends) for codes in (_FIRST, _SECOND)]
        self.mask = np.uint64(2**64 - 2 ** (64 - hash_bits))

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first word, fingerprint and second hash of each phrase of ``size`` words."""
        at = np.arange(max(len(self.starts) - size + 1, 0))
        at = at[self.piece[at] == self.piece[at + size - 1]]
        group = self.groups[self.owner[at]] + np.uint64(size)
        first, second = (hash_spans(words, at, at + size) for words in self.words)
        return at, mix(first ^ mix(group)) & self.mask, second & np.uint64(0xFFFFFFFF)

    def frequent(self, size: int, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Those whose shorter phrases are marked in the map ``known``."""
        at, prints, second = self.of(size)
        if known is not None:
            part_at, part, _ = self.of(size - 1)
            bit = part >> np.uint64(64 - MAP_BITS)
            marked = np.zeros(len(self.starts) + 1, bool)
            marked[part_at] = known[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)
            keep = marked[at] & marked[at + 1]
            at, prints, second = at[keep], prints[keep], second[keep]
        return at, prints, second

    def text(self, at: int, size: int) -> str:
        return b" ".join(self.raw[self.starts[i] : self.ends[i]].tobytes() for i in range(at, at + size)).decode()


def _summed(prints: np.ndarray, *columns: tuple[np.ufunc, np.ndarray]) -> list[np.ndarray]:
    """The sorted distinct fingerprints, and each column reduced over its rows."""
    order = np.argsort(prints)
    prints = prints[order]
    first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])) if len(prints) else np.empty(0, np.int64)
    return [prints[first], *(how.reduceat(values[order], first, dtype=values.dtype) if len(first) else values for how, values in columns)]


def _count(size: int, known: np.ndarray | None, parts: int, hash_bits: int):
    """Fingerprints with their counts, packed for each part of their range."""

    def pack(held: list[tuple]) -> pa.RecordBatch:
        prints, second, keys = (np.concatenate(x) for x in zip(*held))
        ones = np.ones(len(prints), np.uint32)
        found = _summed(prints, (np.add, ones), (np.add, second), (np.minimum, keys))
        cuts = np.searchsorted((found[0] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
        filled = np.flatnonzero(np.diff(cuts))
        return pa.RecordBatch.from_arrays(
            [pa.array(filled), *(pa.array([x[cuts[i] : cuts[i + 1]].tobytes() for i in filled], pa.binary()) for x in found)],
            ["part", "prints", "counts", "second", "keys"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            groups, keys = (np.asarray(batch.column(c)) for c in ("group_key", "text_key"))
            for row, texts in chunks(batch.column("text")):
                phrases = Phrases(texts, groups[row : row + len(texts)], hash_bits)
                at, prints, second = phrases.frequent(size, known)
                held.append((prints, second.astype(np.uint32), keys[row + phrases.owner[at]].astype(np.uint32)))
                n += len(prints)
                if n >= HELD:
                    yield pack(held)
                    held, n = [], 0
        if n:
            yield pack(held)

    return count


def _sum(least: int):
    def total(group: pa.Table) -> pa.Table:
        kinds = {"prints": np.uint64, "counts": np.uint32, "second": np.uint32, "keys": np.uint32}
        prints, counts, second, keys = (np.frombuffer(b"".join(group[c].to_pylist()), t) for c, t in kinds.items())
        found = _summed(prints, (np.add, counts.astype(np.int64)), (np.add, second), (np.minimum, keys))
        often = found[1] >= least
        return pa.table(dict(zip(("fingerprint", "f", "second", "text_key"), (x[often].astype(np.int64) for x in found))))

    return total


def _read(hash_bits: int):
    """The phrases that a text is to give, and whether all that share a
    fingerprint were this phrase."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, texts in chunks(batch.column("text")):
                asked = batch.column("asked").slice(row, len(texts)).flatten()
                prints, sizes, f, sums = (np.asarray(asked.field(c)) for c in ("fingerprint", "size", "f", "second"))
                phrases = Phrases(texts, np.asarray(batch.column("group_key"))[row : row + len(texts)], hash_bits)
                for size in np.unique(sizes):
                    at, held, second = phrases.of(int(size))
                    held, first = np.unique(held, return_index=True)
                    wanted = np.flatnonzero(sizes == size)
                    place = np.searchsorted(held, prints[wanted].view(np.uint64))
                    for i, k in zip(wanted.tolist(), place.tolist()):
                        if k < len(held) and int(held[k]) == int(prints[i]) % 2**64:
                            j = first[k]
                            out.append((int(prints[i]), batch.column("grouped")[row + int(phrases.owner[at[j]])].as_py(), int(size),
                                        phrases.text(int(at[j]), int(size)), int(f[i]), int(second[j]) * int(f[i]) % 2**32 == int(sums[i])))
            types = [pa.int64(), pa.string(), pa.int32(), pa.string(), pa.int64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], t) for i, t in enumerate(types)], ["fingerprint", "grouped", "size", "phrase", "f", "sure"])

    return read


def _recount(shared: dict[int, np.ndarray], hash_bits: int):
    """The words of every phrase with one of some fingerprints."""

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                phrases = Phrases(texts, np.asarray(batch.column("group_key"))[row : row + len(texts)], hash_bits)
                for size, prints in shared.items():
                    at, held, _ = phrases.of(size)
                    at = at[np.isin(held, prints)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("grouped").take(pa.array(row + phrases.owner[at])), pa.array(np.full(len(at), size, np.int32)),
                         pa.array([phrases.text(int(i), size) for i in at], pa.string())], ["grouped", "size", "phrase"])

    return recount


def frequent_phrases(
    docs: DataFrame, longest: int = 3, least: int = 10, group: str = "lang", text: str = "text", hash_bits: int = 64
) -> DataFrame:
    """``grouped``, ``size``, ``phrase`` and ``f``, its number of occurrences, for
    every phrase of 1 to ``longest`` words that its group holds ``least`` times.

    Fewer ``hash_bits`` only make it more frequent that phrases are counted again.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "phrases")
    texts = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("grouped"), F.coalesce(text, F.lit("")).alias("text"))
    texts = texts.withColumns({
        "group_key": F.xxhash64("grouped"), "text_key": F.xxhash64("grouped", "text").bitwiseAND(0xFFFFFFFF)})
    size_of_all = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size_of_all // PART_BYTES
    known = None
    for size in range(1, longest + 1):
        texts.select("group_key", "text_key", "text").mapInArrow(
            _count(size, known, parts, hash_bits), "part long, prints binary, counts binary, second binary, keys binary",
        ).groupBy("part").applyInArrow(_sum(least), "fingerprint long, f long, second long, text_key long").write.parquet(
            f"{folder}/counts/size={size}")
        if size < longest:
            bit = F.shiftrightunsigned("fingerprint", 64 - MAP_BITS)
            marks = spark.read.parquet(f"{folder}/counts/size={size}").groupBy(F.shiftright(bit, 6).alias("place")).agg(
                F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - MAP_BITS}) & 63 as int)))").alias("bits")).toArrow()
            known = np.zeros(1 << MAP_BITS - 6, np.uint64)
            known[marks["place"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)

    counts = spark.read.parquet(f"{folder}/counts")
    asked = counts.groupBy("text_key").agg(F.collect_list(F.struct("fingerprint", "size", "f", "second")).alias("asked"))
    texts.join(asked, "text_key").select("grouped", "group_key", "text", "asked").mapInArrow(
        _read(hash_bits), "fingerprint long, grouped string, size int, phrase string, f long, sure boolean",
    ).dropDuplicates(["fingerprint", "size"]).write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")
    shared: dict[int, list[int]] = {}
    for size, fingerprint in phrases.where("not sure").select("size", "fingerprint").collect():
        shared.setdefault(size, []).append(fingerprint)
    sure = phrases.where("sure").select("grouped", "size", "phrase", "f")
    if not shared:
        return sure
    again = texts.select("grouped", "group_key", "text").mapInArrow(
        _recount({k: np.array(v, np.int64).view(np.uint64) for k, v in shared.items()}, hash_bits), "grouped string, size int, phrase string")
    return sure.unionByName(again.groupBy("grouped", "size", "phrase").agg(F.count("*").alias("f")).where(F.col("f") >= least))


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50, top: int = 2000,
    group: str = "lang", text: str = "text", hash_bits: int = 64,
) -> DataFrame:
    """The ``top`` phrases of each group: group, rank, phrase, its occurrences
    ``a``, those of both parts at the weakest cut (``l`` and ``r``), all words of
    the group ``n``, and the score 1,000,000 * a * a / (l * r), rounded down.

    A phrase goes if a longer one that contains it has at least ``absorbed``
    percent of its occurrences.  Equal scores rank by occurrences, then by phrase.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "collocations")
    frequent_phrases(docs, longest, least, group, text, hash_bits).write.parquet(folder)
    phrases = spark.read.parquet(folder).withColumn("words", F.split("phrase", " "))
    candidates = phrases.where("size > 1")
    inner = candidates.where("size > 2").select(
        "grouped", "f", F.explode(F.expr("""flatten(transform(sequence(2, size - 1), n ->
            transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))""")).alias("phrase"))
    inner = inner.groupBy("grouped", "phrase").agg(F.max("f").alias("longer"))
    kept = candidates.join(inner, ["grouped", "phrase"], "left").where(
        f"longer is null or 100 * longer < {int(absorbed)} * f").drop("longer")

    part = lambda words, name: phrases.select("grouped", F.col("phrase").alias(words), F.col("f").alias(name))
    cuts = kept.select("grouped", "phrase", "words", "size", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumns({
        "first": F.expr("array_join(slice(words, 1, k), ' ')"), "rest": F.expr("array_join(slice(words, k + 1, size - k), ' ')")})
    cuts = cuts.join(part("first", "l"), ["grouped", "first"]).join(part("rest", "r"), ["grouped", "rest"])
    wide = "decimal(16, 0)"
    cuts = cuts.withColumn("score", F.expr(
        f"(cast(a as {wide}) * cast(a as {wide}) * 1000000) div (cast(l as {wide}) * cast(r as {wide}))"))
    scored = cuts.groupBy("grouped", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "grouped", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("grouped").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = docs.groupBy(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("grouped")).agg(
        F.sum(F.regexp_count(text, F.lit(r"[^ \t.,;:!?\n\x0B\f\r]+"))).cast("long").alias("n"))
    return best.join(words, "grouped").select(
        F.col("grouped").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
