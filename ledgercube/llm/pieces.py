"""Encode texts into the pieces of a SentencePiece model, and decode them.

The model is a weighted transducer: it escapes blanks, reads pieces, and falls
back to single bytes for characters that no piece covers.  A text's encoding is
the path of least weight through it.  In a model built by merges, a path is
free if each two neighbours on it would stay apart when merged on their own,
and impossible otherwise; exactly one path through any text is free.  In a
unigram model the weight is the negative sum of the pieces' scores.

Pieces never reach over the start of a word, so each distinct word is encoded
once for many texts.  Words are told apart by a 64-bit hash.  Null and empty texts have no pieces.  Other columns pass
through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgercube.llm.words import BYTE_CODES, chunks, hash_spans, spread, text_bytes

BLANK = "▁"
#: Places for pairs of pieces that a task remembers, as a power of two.  A pair
#: takes the place of another with the same hash.
REMEMBERED = 21
#: The weight of a character without a piece in a unigram model.
NO_PIECE = 1e6
#: Bytes of text encoded at a time; a longer text is encoded alone, whole.
CHUNK_BYTES = 1 << 22
#: Characters of distinct words whose paths grow together; a longer word is encoded alone, whole.
CHARACTERS = 1 << 17
#: Words hashed and pieces spelt at a time.
AT_ONCE = 1 << 16


def _place(keys: np.ndarray, bits: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


@dataclass
class PieceModel:
    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    merges: bool
    pieces: list[bytes] = field(default_factory=list)

    def __post_init__(self) -> None:
        lengths = np.array(list(map(len, self.pieces)), np.int64)
        self.spelling = np.frombuffer(b"".join(self.pieces), np.uint8), np.cumsum(lengths) - lengths, lengths
        self.edges: tuple[dict, dict] = ({}, {})
        self.remembered: tuple[np.ndarray, np.ndarray] | None = None
        if self.merges:  # a piece that no merges lead to never occurs
            self.scores = {x: s for x, s in self.scores.items() if len(x) == 1 or self.halves(x)}
        self.texts = list(self.scores)
        self.numbers = np.array([self.ids[x] for x in self.texts], np.int64)
        self.costs = -np.array([self.scores[x] for x in self.texts])
        self.states = self.compiled()

    def compiled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The states of the transducer, which reads pieces by their common
        beginnings: a hash table of steps (state and character; -1 where free), the
        state that each leads to, and the number of the piece that ends in a state, or -1."""
        steps, accepts = {}, [-1]
        for number, text in enumerate(self.texts):
            state = 0
            for character in text:
                state = steps.setdefault(state << 21 | ord(character), len(accepts))
                if state == len(accepts):
                    accepts.append(-1)
            accepts[state] = number
        bits = len(steps).bit_length() + 1
        keys, states = np.full(1 << bits, -1), np.full(1 << bits, -1)
        for step, place in zip(steps, _place(np.array(list(steps), np.int64), bits).tolist()):
            while keys[place] >= 0:
                place = (place + 1) % len(keys)
            keys[place], states[place] = step, steps[step]
        return keys, states, np.array(accepts, np.int64)

    def follow(self, step: np.ndarray) -> np.ndarray:
        """The state that each step leads to, or -1."""
        keys, states, _ = self.states
        place = _place(step, len(keys).bit_length() - 1)
        found = keys[place]
        other = np.flatnonzero((found != step) & (found >= 0))
        while len(other):
            place[other] = (place[other] + 1) % len(keys)
            found = keys[place[other]]
            other = other[(found != step[other]) & (found >= 0)]
        return states[place]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file.  Models that rewrite characters are refused."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize("ﬁ A　①") != f"{BLANK}ﬁ{BLANK}A　①":
            raise ValueError(f"{path}: models that normalise characters or drop blanks are not supported")
        count = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(count)]
        plain = [i for i in range(count) if not special[i] and not model.is_byte(i)]
        text = [model.id_to_piece(i) for i in range(count)]
        byte_ids = [i for i in range(count) if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError(f"{path}: a model with byte fallback is needed")
        decoded = [b"" if special[i] else text[i].replace(BLANK, " ").encode() for i in range(count)]
        for value, i in enumerate(byte_ids):
            decoded[i] = bytes([value])
        scores = {text[i]: model.get_score(i) for i in plain}
        # Scores of merges are their ranks; those of a unigram model are logarithms.
        by_rank = all(s == int(s) for s in scores.values())
        return cls(scores, {text[i]: i for i in plain}, byte_ids, by_rank, decoded)

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge gives the piece; None for a character, or
        if merging the piece's characters by the best score gives no such end."""
        parts = list(piece)
        while len(parts) > 2:
            options = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not options:
                return None
            i = min(options)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts) if len(parts) == 2 else None

    def growth(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at one end of a piece while it is merged (0: its start,
        1: its end), from the character on, each with the time it grows."""
        known = self.edges[side].get(piece)
        if known is None:
            halves = self.halves(piece)
            known = [(piece, math.inf)]
            if halves:
                grown = self.growth(halves[side], side)
                time = max(-self.scores[piece], grown[-2][1] if len(grown) > 1 else -math.inf)
                known = [*grown[:-1], (grown[-1][0], time), *known]
            self.edges[side][piece] = known
        return known

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether no merge ever joins the end of ``a`` to the start of ``b``.

        A merge happens once its time comes while both parts still stand; of
        two at the same time, the one further left.
        """
        left, right, i, j = self.growth(a, 1), self.growth(b, 0), 0, 0
        while True:
            (x, x_grows), (y, y_grows) = left[i], right[j]
            score = self.scores.get(x + y)
            if score is not None and -score < x_grows and -score <= y_grows:
                return False
            if x_grows == y_grows == math.inf:
                return True
            if x_grows <= y_grows:
                i += 1
            else:
                j += 1

    def pieces_in(self, code: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and number of every piece in the words, shorter ones
        first; -1 stands for a character without a piece.  ``ends`` is the end of
        the word at each place."""
        accepts = self.states[2]
        at, state, size = np.arange(len(code)), np.zeros(len(code), np.int64), 0
        found = [(at[:0], at[:0], at[:0])]
        while len(at):
            size += 1
            state = self.follow(state << 21 | code[at + size - 1])
            piece = np.where(state >= 0, accepts[state], -1)
            hit = (piece >= 0) | (size == 1)
            found.append((at[hit], np.full(int(hit.sum()), size), piece[hit]))
            on = (state >= 0) & (at + size < ends[at])
            at, state = at[on], state[on]
        return tuple(map(np.concatenate, zip(*found)))

    def free(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether neighbours stay apart; characters without a piece always do."""
        if self.remembered is None:
            self.remembered = np.full(1 << REMEMBERED, -1), np.zeros(1 << REMEMBERED, bool)
        pairs, apart = self.remembered
        asked = before * len(self.texts) + piece
        place = _place(asked, REMEMBERED)
        out = (before < 0) | (piece < 0)
        known = pairs[place] == asked
        out |= known & apart[place]
        new = np.flatnonzero(~out & ~known)
        if len(new):
            found, which = np.unique(asked[new], return_inverse=True)
            parts = (divmod(pair, len(self.texts)) for pair in found.tolist())
            answers = np.array([self.stay_apart(self.texts[a], self.texts[b]) for a, b in parts], bool)
            out[new] = answers[which]
            # Of several pairs for one place, the same one must leave its answer there.
            place, last = np.unique(_place(found, REMEMBERED), return_index=True)
            pairs[place], apart[place] = found[last], answers[last]
        return out

    def encode_words(self, code: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids on the best path of every word, and their number for each word.
        ``code`` holds the characters of all words, which have ``sizes``.  The paths
        of all words grow together, character by character."""
        firsts = np.repeat(np.cumsum(sizes) - sizes, sizes)
        start, size, piece = self.pieces_in(code, firsts + np.repeat(sizes, sizes))
        last = start + size - 1
        depth = last - firsts[last]
        # Numbers of 16 bits are sorted in linear time.
        order = np.argsort(depth.astype(np.uint16) if sizes.max(initial=0) <= 1 << 16 else depth, kind="stable")
        start, size, piece, last = start[order], size[order], piece[order], last[order]
        cuts = np.flatnonzero(np.diff(last - firsts[last], prepend=-1, append=-2))
        best, length, weight = np.full(len(code), -1), np.ones(len(code), np.int64), np.zeros(len(code))
        for s, e in zip(cuts, cuts[1:]):
            x, own, end = start[s:e], piece[s:e], last[s:e]
            inner = x > firsts[end]
            if self.merges:
                keep = np.flatnonzero(self.free(np.where(inner, best[x - 1], -1), own))
            else:
                total = np.where(inner, weight[x - 1], 0) + np.where(own >= 0, self.costs[own], NO_PIECE)
                keep = np.argsort(-total, kind="stable")  # the least comes last and stays
                weight[end[keep]] = total[keep]
            best[end[keep]], length[end[keep]] = own[keep], size[s:e][keep]
        ends, on_path = (np.cumsum(sizes) - 1)[sizes > 0], np.zeros(len(code), bool)
        while len(ends):
            on_path[ends] = True
            before = ends - length[ends]
            ends = before[before >= firsts[ends]]
        ends = np.flatnonzero(on_path)
        owner = np.repeat(np.arange(len(sizes)), sizes)[ends]
        ids = np.where(best[ends] >= 0, self.numbers[best[ends]], -1)
        lost = np.flatnonzero(ids < 0)
        if len(lost):  # single bytes stand for these characters
            spelt = [[self.byte_ids[b] for b in chr(c).encode()] for c in code[ends[lost]].tolist()]
            times = np.ones(len(ids), np.int64)
            times[lost] = list(map(len, spelt))
            ids, owner = np.repeat(ids, times), np.repeat(owner, times)
            ids[ids < 0] = [i for part in spelt for i in part]
        return ids, np.bincount(owner, minlength=len(sizes))

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces of some texts, and where those of each text start
        (one more than there are texts).  Each distinct word is encoded once."""
        texts = pc.replace_substring(texts.fill_null(""), BLANK, " ")
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
        raw, at = text_bytes(texts)
        blank = np.append(raw == 32, False)
        start = blank.copy()
        start[1:] &= ~blank[:-1]
        start[at[:-1][np.diff(at) > 0]] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(raw))[: len(starts)]
        hashes = np.empty(len(starts), np.uint64)
        for i in range(0, len(starts), AT_ONCE):
            s, e = starts[i : i + AT_ONCE], ends[i : i + AT_ONCE]
            hashes[i : i + AT_ONCE] = hash_spans(BYTE_CODES[raw[s[0] : e[-1]]], s - s[0], e - s[0])
        _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        spelt = raw[spread(starts[one], (ends - starts)[one])]
        code = np.frombuffer(spelt.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        code[code == 32] = ord(BLANK)
        # Every character has one byte that does not go on with another.
        characters = np.append(0, np.cumsum((spelt & 0xC0) != 0x80))
        cuts, done, parts = characters[np.append(0, np.cumsum((ends - starts)[one]))], 0, []
        while done < len(one) or not parts:
            upto = max(done + 1, int(np.searchsorted(cuts, cuts[done] + CHARACTERS, "right")) - 1)
            parts.append(self.encode_words(code[cuts[done] : cuts[min(upto, len(one))]], np.diff(cuts[done : upto + 1])))
            done = upto
        ids, lengths = map(np.concatenate, zip(*parts))
        ids = ids[spread((np.cumsum(lengths) - lengths)[which], lengths[which])]
        return ids, np.append(0, np.cumsum(lengths[which]))[np.searchsorted(starts, at)]

    def decode_all(self, ids: np.ndarray, at: np.ndarray) -> list[str]:
        """The texts of pieces.  Bytes that are no character become U+FFFD."""
        flat, starts, lengths = self.spelling
        parts = (ids[i : i + AT_ONCE] for i in range(0, len(ids), AT_ONCE))
        data = b"".join(flat[spread(starts[part], lengths[part])].tobytes() for part in parts)
        cuts = np.append(0, np.cumsum(lengths[ids]))[at].tolist()
        return [data[s + 1 : e].decode("utf-8", "replace") for s, e in zip(cuts, cuts[1:])]

    def encode(self, text: str | None) -> list[int]:
        return self.encode_all(pa.array([text], pa.string()))[0].tolist()

    def decode(self, ids: list[int]) -> str:
        return self.decode_all(np.array(ids, np.int64), np.array([0, len(ids)]))[0]


def encode_documents(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add ``piece_ids`` and ``decoded``, the text that they give back."""
    docs = docs.drop("piece_ids", "decoded")
    schema = StructType([*docs.schema, *StructType.fromDDL("piece_ids array<int>, decoded string")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch.column(text), CHUNK_BYTES):
                ids, at = model.encode_all(texts)
                part = batch.slice(row, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())),
                     pa.array(model.decode_all(ids, at), pa.string())],
                    [*part.schema.names, "piece_ids", "decoded"],
                )

    return docs.mapInArrow(encode, schema)
