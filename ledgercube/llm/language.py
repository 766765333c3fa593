"""Language identification with a byte convolutional network.

Filters of several widths run over the bytes of fixed-length windows, the
greatest response of each filter goes to a softmax over the languages, and a
text's probabilities are the mean over all its windows.  The network is fitted
in numpy on a bounded sample of labelled texts.

Letters are lowered and everything in ASCII that is no letter counts as a
blank, so shouting and symbols do not matter.  A null text, or one without any
letter, is ``und`` with score 0.  Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgercube.llm.samples import sample_per_label
from ledgercube.llm.words import chunks, text_bytes

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Labelled texts of each language to fit on, and bytes taken from each.
SAMPLE, SAMPLE_CHARS = 1500, 300


def _plain_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    for b in range(128):
        table[b] = ord(chr(b).lower()) if chr(b).isalpha() else 32
    return table


_PLAIN = _plain_table()


def plain_bytes(raw: np.ndarray) -> np.ndarray:
    """Lower-case bytes; accented capitals of Latin-1 are lowered too."""
    plain = _PLAIN[raw]
    capital = (raw[1:] >= 0x80) & (raw[1:] <= 0x9E) & (raw[1:] != 0x97) & (raw[:-1] == 0xC3)
    plain[1:][capital] += 32
    return plain


@dataclass
class ByteNetwork:
    """``filters[width]`` has a response for each place, byte and filter."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def __post_init__(self) -> None:
        self.pairs: dict[int, list[np.ndarray]] = {}

    def respond(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per window the greatest response of every filter and its place."""
        best, places = [], []
        for width, table in self.filters.items():
            n = windows.shape[1] - width + 1
            total = sum(table[i][windows[:, i : i + n]] for i in range(width))
            best.append(total.max(1))
            places.append(total.argmax(1))
        return np.concatenate(best, 1), np.concatenate(places, 1)

    def respond_fast(self, windows: np.ndarray) -> np.ndarray:
        """The responses alone, looked up for two bytes at a time."""
        if not self.pairs:
            for width, table in self.filters.items():
                padded = np.concatenate([table, np.zeros((width % 2, 256, FILTERS), np.float32)])
                self.pairs[width] = [
                    (padded[i][:, None] + padded[i + 1][None]).reshape(65536, FILTERS) for i in range(0, width, 2)
                ]
        codes = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
        best = []
        for width, tables in self.pairs.items():
            # An odd filter's last table ignores its second byte, so all end alike.
            n = codes.shape[1] - 2 * (len(tables) - 1)
            total = np.take(tables[0], codes[:, :n], axis=0)
            for i, table in enumerate(tables[1:], 1):
                total += np.take(table, codes[:, 2 * i : 2 * i + n], axis=0)
            while n > 1:  # halves that may overlap: faster than a maximum along a short axis
                half = -(-n // 2)
                total = np.maximum(total[:, :half], total[:, n - half :])
                n = half
            best.append(total[:, 0])
        return np.concatenate(best, 1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self.respond_fast(windows) + self.bias, 0)
        scores = pooled @ self.output + self.output_bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)


def fit(texts: list[str], labels: list[str], epochs: int = 12, seed: int = 3) -> ByteNetwork:
    """Fit the network with Adam on windows cut at random places and lengths."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    n_filters = FILTERS * len(WIDTHS)
    net = ByteNetwork(
        languages,
        {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        np.zeros(n_filters, np.float32),
        rng.normal(0, 0.3, (n_filters, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    plain = [plain_bytes(np.frombuffer((t + " ").encode(), np.uint8)) for t in texts]
    params = [*net.filters.values(), net.bias, net.output, net.output_bias]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(plain))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            windows = np.full((len(batch), WINDOW), 32, np.uint8)
            for row, i in enumerate(batch):
                size = int(rng.integers(12, WINDOW))
                start = int(rng.integers(0, max(1, len(plain[i]) - size)))
                piece = plain[i][start : start + size]
                windows[row, : len(piece)] = piece
            best, places = net.respond(windows)
            pooled = np.maximum(best + net.bias, 0)
            scores = pooled @ net.output + net.output_bias
            error = np.exp(scores - scores.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(batch)), target[batch]] -= 1
            error /= len(batch)
            back = (error @ net.output.T) * (pooled > 0)
            grads = []
            for k, (width, table) in enumerate(net.filters.items()):
                grad, own = np.zeros_like(table), slice(k * FILTERS, (k + 1) * FILTERS)
                for i in range(width):
                    seen = np.take_along_axis(windows, places[:, own].astype(np.int64) + i, 1)
                    np.add.at(grad[i], (seen, np.arange(FILTERS)), back[:, own])
                grads.append(grad)
            grads += [back.sum(0), pooled.T @ error, error.sum(0)]
            step += 1
            for p, g, a, b in zip(params, grads, first, second):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                p -= 0.01 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return net


def _identify(texts: pa.Array, net: ByteNetwork) -> np.ndarray:
    """The mean probabilities of each text over all its windows."""
    out = np.zeros((len(texts), len(net.languages)))
    for row, part in chunks(texts, 1 << 19):
        raw, at = text_bytes(part)
        padded = np.concatenate([plain_bytes(raw), np.full(WINDOW, 32, np.uint8)])
        counts = np.maximum(1, -(-np.diff(at) // WINDOW))
        owner = np.repeat(np.arange(len(part)), counts)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin, end = at[owner] + number * WINDOW, at[owner + 1]
        for some in np.array_split(np.arange(len(owner)), max(1, len(owner) // 48)):
            index = begin[some][:, None] + np.arange(WINDOW)
            windows = np.where(index < end[some][:, None], padded[np.minimum(index, len(padded) - 1)], np.uint8(32))
            np.add.at(out, row + owner[some], net.probabilities(windows))
        out[row : row + len(part)] /= counts[:, None]
    return out


def fit_on_labelled(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id") -> ByteNetwork | None:
    """Fit on about ``SAMPLE`` labelled texts of each language, taking up to
    ``SAMPLE_CHARS`` characters at a place given by a hash.  None without labels."""
    usable = labelled.where(F.col(language).isNotNull() & F.coalesce(F.col(text), F.lit("")).rlike(r"\p{L}"))
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(1)))
    rows = sample_per_label(
        usable.select(key, text, language), language, key, SAMPLE, "language",
        lambda df: df.select(F.substr(text, (place + 1).cast("int"), F.lit(SAMPLE_CHARS)), language),
    )
    rows.sort()
    return fit([r[0] for r in rows], [r[1] for r in rows]) if rows else None


def identify_language(docs: DataFrame, net: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) to every document."""
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema, *StructType.fromDDL("lang_pred string, score double")])
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = _identify(batch.column(text), net)
            best = odds.argmax(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([net.languages[i] for i in best], pa.string()),
                 pa.array(np.clip(odds[np.arange(len(best)), best], 0, 1))],
                [*batch.schema.names, "lang_pred", "score"],
            )

    scored = docs.mapInArrow(predict, schema) if net else docs.withColumns(
        {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
    )
    return scored.withColumns({
        "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(has_letter, F.col("score")).otherwise(0.0),
    })
