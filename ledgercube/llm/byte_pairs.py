"""Encode texts into the tokens of a byte-level BPE vocabulary, and decode them.

Texts are split into pieces, and no token reaches over a split.  Encoding is a
reduction over a tree: a piece is cut into short leaves, which are encoded on
their own, and neighbours are joined two by two.  To join, a window of tokens
around the seam is encoded again, and grows until its outermost tokens fit their
neighbours.

Two neighbouring tokens fit if encoding their bytes together gives the same two
tokens.  Merges go by rank, and whether two tokens ever merge across their seam
depends on these two alone, so a sequence in which all neighbours fit is the
encoding of the whole.  Tokens outside the window fit each other already.

The distinct pieces of many texts are encoded at once.  They are told apart by a
hash; a text that its tokens do not give back is encoded again piece by piece.

Null texts are empty and have no tokens.  Other columns pass through; columns
named ``token_ids`` and ``decoded`` are replaced.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgercube.llm.words import BYTE_CODES, chunks, hash_spans, spread, text_bytes

#: What ends a contraction that is split off, as in "we'll".
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Pieces are cut into leaves of up to this many bytes.
LEAF_BYTES = 32
#: Tokens on either side of a seam that are encoded again at first.
SEAM = 2
#: Pairs of tokens whose fit a task remembers.
REMEMBERED = 250_000
#: Bytes of text encoded at a time; a longer text is encoded alone, whole.
CHUNK_BYTES = 1 << 22
#: Tokens decoded at a time, before the parts are joined.
LEAF_TOKENS = 1 << 20

LETTER, NUMBER, SPACE, OTHER = range(4)


def character_kinds() -> np.ndarray:
    """For every code point whether it is a letter, number, white space or other."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.findall(pattern, everything):
            kinds[ord(run[0]) : ord(run[-1]) + 1] = kind
    return kinds


class BytePairs:
    """A vocabulary: tokens as bytes with their ranks, which are their ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.kinds = character_kinds()
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        splits = [(ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.pairs, self.merged = np.array(sorted(splits), np.int64).reshape(-1, 2).T.copy()
        self.fitting: dict[tuple[int, int], bool] = {}

    @classmethod
    def load(cls, path: str) -> BytePairs:
        """Read a file of lines with a token in base 64 and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    @cached_property
    def spelling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all tokens, and where each id starts and how long it is."""
        lengths = np.zeros(max(self.tokens, default=-1) + 1, np.int64)
        for i, token in self.tokens.items():
            lengths[i] = len(token)
        flat = b"".join(self.tokens.get(i, b"") for i in range(len(lengths)))
        return np.frombuffer(flat, np.uint8), np.cumsum(lengths) - lengths, lengths

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece starts in the bytes of all texts, and the number of
        the first piece of each text (one more than there are texts).

        A piece is a contraction, or a run of letters, of numbers or of other
        signs with one blank before it, or white space.
        """
        raw, at = text_bytes(texts)
        code = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
        if not len(code):
            return np.empty(0, np.int64), np.zeros(len(at), np.int64)
        place = np.append(0, np.cumsum(1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)))
        first = np.zeros(len(code) + 1, bool)
        first[np.searchsorted(place, at)] = True
        kind = self.kinds[code]
        start = first.copy()
        start[1:-1] |= kind[1:] != kind[:-1]
        # The last white space before a word stands alone, or belongs to the word if it is a blank.
        last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:-1])
        start[last] = True
        start[last[code[last] == 32] + 1] = False
        quote = np.flatnonzero((code == ord("'")) & start[:-1])
        code, ends = np.append(code, [0, 0, 0]), np.append(first, [True, True])
        for letters in CONTRACTIONS:
            found = quote
            for i, letter in enumerate(letters, 1):
                found = found[(code[found + i] == ord(letter)) & ~ends[found + i]]
            start[found + 1] = False
            start[found + len(letters) + 1] = True
        starts = place[np.flatnonzero(start[:-1])]
        return starts, np.searchsorted(starts, at)

    def merge_all(self, leaves: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge each leaf's neighbours by the least rank, the leftmost first.
        Gives all tokens and their number for each leaf."""
        ids = self.byte_ids[np.frombuffer(b"".join(leaves), np.uint8)]
        owner = np.repeat(np.arange(len(leaves)), list(map(len, leaves)))
        none = np.int64(2**30)
        done_ids, done_owner = [ids[:0]], [owner[:0]]

        def rank(at: np.ndarray) -> np.ndarray:
            """What the tokens at ``at`` and after them merge to."""
            after = np.minimum(at + 1, len(ids) - 1)
            pair = ids[at] << 32 | ids[after]
            found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            return np.where((self.pairs[found] == pair) & (owner[after] == owner[at]) & (after > at), self.merged[found], none)

        ranks = rank(np.arange(len(ids))) if len(ids) and len(self.pairs) else np.full(len(ids), none)
        while len(ids):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), first)
            open_ = best >> 32 < none
            if not open_.all():
                keep = np.repeat(open_, np.diff(np.append(first, len(ids))))
                done_ids.append(ids[~keep])
                done_owner.append(owner[~keep])
                moved = np.cumsum(keep) - 1
                ids, owner, ranks = ids[keep], owner[keep], ranks[keep]
                best = best[open_]
                best = best >> 32 << 32 | moved[best & 0xFFFFFFFF]
            at = best & 0xFFFFFFFF
            ids[at] = best >> 32
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            ids, owner, ranks = ids[keep], owner[keep], ranks[keep]
            if len(ids):
                ranks[at] = rank(at)
                before = at[at > 0] - 1
                ranks[before] = rank(before)
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(leaves))

    def merge(self, piece: bytes) -> tuple[int, ...]:
        return tuple(self.merge_all([piece])[0].tolist())

    def fit(self, left: int, right: int) -> bool:
        known = self.fitting.get((left, right))
        if known is None:
            if len(self.fitting) >= REMEMBERED:
                self.fitting.clear()
            known = self.fitting[left, right] = self.merge(self.tokens[left] + self.tokens[right]) == (left, right)
        return known

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two neighbouring stretches from those of each."""
        if self.fit(left[-1], right[0]):
            return left + right
        before, after = SEAM, SEAM
        while True:
            start, end = max(len(left) - before, 0), min(after, len(right))
            window = self.merge(b"".join(map(self.tokens.__getitem__, left[start:] + right[:end])))
            starts_well = not start or self.fit(left[start - 1], window[0])
            ends_well = end == len(right) or self.fit(window[-1], right[end])
            if starts_well and ends_well:
                return left[:start] + window + right[end:]
            before, after = before if starts_well else 2 * before, after if ends_well else 2 * after

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of some pieces and their number for each piece."""
        leaves, counts = [], []
        for piece in pieces:
            cut = [piece] if piece in self.ranks else [piece[i : i + LEAF_BYTES] for i in range(0, len(piece), LEAF_BYTES)]
            leaves += cut
            counts.append(len(cut))
        ids, lengths = self.merge_all(leaves)
        if len(leaves) == len(pieces):
            return ids, lengths
        ends, out, at = np.cumsum(lengths), [], 0
        for count in counts:
            parts = [tuple(ids[ends[i] - lengths[i] : ends[i]].tolist()) for i in range(at, at + count)]
            while len(parts) > 1:
                parts = [self.join(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
            out.append(parts[0])
            at += count
        return np.array([i for part in out for i in part], np.int64), np.array(list(map(len, out)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of some texts, and where those of each text start (one
        more than there are texts)."""
        raw, at = text_bytes(texts)
        starts, first = self.split(texts)
        ends = np.append(starts[1:], len(raw))[: len(starts)]
        _, one, which = np.unique(hash_spans(BYTE_CODES[raw], starts, ends), return_index=True, return_inverse=True)
        data = raw.tobytes()
        ids, lengths = self.encode_pieces([data[s:e] for s, e in zip(starts[one].tolist(), ends[one].tolist())])
        lengths_of_all = lengths[which]
        ids = ids[spread((np.cumsum(lengths) - lengths)[which], lengths_of_all)]
        offsets = np.append(0, np.cumsum(lengths_of_all))[first]
        if self.decode(ids) != data:  # two pieces had the same hash
            ids, lengths = self.encode_pieces([data[s:e] for s, e in zip(starts.tolist(), ends.tolist())])
            offsets = np.append(0, np.cumsum(lengths))[first]
        return ids, offsets

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of tokens: those of both halves, one after the other."""
        if len(ids) > LEAF_TOKENS:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        flat, starts, lengths = self.spelling
        return flat[spread(starts[ids], lengths[ids])].tobytes()


def encode_documents(docs: DataFrame, vocabulary: BytePairs, text: str = "text") -> DataFrame:
    """Add ``token_ids``, packed as little-endian unsigned 32-bit integers, and
    ``decoded``, the bytes that they give back."""
    docs = docs.drop("token_ids", "decoded")
    schema = StructType([*docs.schema, *StructType.fromDDL("token_ids binary, decoded binary")])

    def packed(data: bytes, offsets: np.ndarray) -> list[bytes]:
        return [data[s:e] for s, e in zip(offsets.tolist(), offsets[1:].tolist())]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch.column(text), CHUNK_BYTES):
                ids, offsets = vocabulary.encode(texts)
                lengths = np.append(0, np.cumsum(vocabulary.spelling[2][ids]))
                columns = [packed(ids.astype("<u4").tobytes(), 4 * offsets), packed(vocabulary.decode(ids), lengths[offsets])]
                part = batch.slice(row, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(x, pa.binary()) for x in columns)], [*part.schema.names, "token_ids", "decoded"])

    return docs.mapInArrow(encode, schema)
