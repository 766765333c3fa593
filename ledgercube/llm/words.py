"""Hash the words of many texts at once with numpy.

Texts come as Arrow string arrays, whose bytes are used in place.  Hashes are
64 bits wide and depend on the word alone, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\v\f\r"
#: Bytes of text hashed at a time; a longer text is hashed alone, whole.
CHUNKBYTE_CODES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, pow(_BASE, -1, 2**64))}


def lower_table(blanks: bytes = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """For each byte: itself with A-Z lowered, and whether it belongs to words."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    word = np.ones(256, bool)
    word[list(blanks)] = False
    return lower, word


#: Everything in ASCII that is neither a letter nor a digit parts words.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        full = np.full(max(n, CHUNKBYTE_CODES), base, np.uint64)
        full[0] = 1
        made = np.multiply.accumulate(full)
        if n > 2 * CHUNKBYTE_CODES:
            return made
        _powers[base] = made
    return _powers[base][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets at which each begins; null is empty."""
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.empty(0, np.uint8)
    return raw, at - at[0]


def chunks(texts: pa.Array, size: int = CHUNKBYTE_CODES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about ``size`` bytes with their first row's number."""
    _, at = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield row, texts.slice(row, end - row)
        row = end


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of several stretches, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def word_bounds(texts: pa.Array, blanks: bytes = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Where every word starts and ends in the bytes of all texts."""
    raw, at = text_bytes(texts)
    inside = np.concatenate([[False], lower_table(blanks)[1][raw], [False]])
    first = np.zeros(len(raw) + 1, bool)
    first[at[:-1]] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    return starts, np.flatnonzero(inside[:-1] & (~inside[1:] | np.append(first[:-1], True)))


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans of a sequence of codes by the prefix sums of one polynomial."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=sums[1:])
    back = _power(pow(_BASE, -1, 2**64), len(codes) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts])


def hash_words(texts: pa.Array, blanks: bytes = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, in order, and the number of the first word of
    each text (one more than there are texts)."""
    raw, at = text_bytes(texts)
    starts, ends = word_bounds(texts, blanks)
    return hash_spans(BYTE_CODES[lower_table(blanks)[0][raw]], starts, ends), np.searchsorted(starts, at)


def shingles(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words within a text, and the offsets
    of each text's runs.  A text with fewer words, but some, has one run: all
    its words."""
    counts = np.diff(at)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    begin = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - at[:-1], runs)
    end = np.repeat(at[1:], runs)
    total = np.zeros(len(begin), np.uint64)
    for i in range(size):
        here = begin + i
        value = words[np.minimum(here, len(words) - 1)] if len(words) else total
        total = total * np.uint64(_BASE) + np.where(here < end, value, np.uint64(i + 1))
    return mix(total), offsets
