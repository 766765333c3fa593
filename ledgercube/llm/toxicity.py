"""Toxicity scores from a bidirectional gated recurrent network.

Each word is a step.  Its inputs are a vector of the word and the mean vector of
its runs of three letters.  Attention over the states of both directions pools a
window of words into one score.  Windows overlap by half and cover the whole text;
a text's score is that of its most toxic window.

The network and the vectors are trained together in numpy on a bounded sample of
labelled texts.  A vector starts from how much more often toxic texts hold its word
or letters.  Null and empty texts score like a window without words.  Other
columns pass through; a column named ``score`` is replaced.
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
from ledgercube.llm.words import PUNCTUATION, chunks, hash_words, lower_table, mix, spread, text_bytes, word_bounds

WINDOW, STRIDE, STATE = 32, 16, 8
#: Length of the vectors, and inputs of a step: both vectors and a constant.
VECTOR = 3
INPUTS = 2 * VECTOR + 1
#: Labelled texts of each class to fit on.
SAMPLE = 2500
TRIGRAMS = 1 << 14


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Inputs:
    """Vectors of known words, sorted by hash, and of hashed letter triples.  The
    last word vector stands for all unknown words."""

    words: np.ndarray
    word_vectors: np.ndarray
    trigram_vectors: np.ndarray

    def numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The vector of every word and the offsets of the texts."""
        hashes, at = hash_words(texts, PUNCTUATION)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[place] == hashes, place, len(self.words) - 1), at

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A row of inputs for every word and the offsets of the texts."""
        numbers, at = self.numbers(texts)
        values = np.ones((len(numbers), INPUTS), np.float32)
        values[:, :VECTOR] = self.word_vectors[numbers]
        starts, ends = word_bounds(texts, PUNCTUATION)
        trigrams = _trigrams(texts)
        for i in range(VECTOR):
            sums = np.concatenate([[0.0], np.cumsum(self.trigram_vectors[trigrams, i], dtype=np.float64)])
            values[:, VECTOR + i] = (sums[ends] - sums[starts]) / (ends - starts)
        return values, at


def _trigrams(texts: pa.Array) -> np.ndarray:
    """A bucket for the three bytes that begin at each byte."""
    raw = lower_table()[0][text_bytes(texts)[0]].astype(np.uint64)
    padded = np.concatenate([raw, np.full(2, 32, np.uint64)])
    code = raw | padded[1:-1] << np.uint64(8) | padded[2:] << np.uint64(16)
    return (mix(code) % np.uint64(TRIGRAMS)).astype(np.int64)


@dataclass
class GatedNetwork:
    """Per direction the weights of inputs and of the state for the update,
    reset and candidate gates; then those of attention and of the output."""

    inputs: Inputs | None
    weights: dict[str, np.ndarray]

    def states(self, x: np.ndarray, side: str, trace: list | None = None) -> np.ndarray:
        """States of one direction; x is (steps, windows, inputs)."""
        w = self.weights
        given = x @ w[f"in_{side}"] + w[f"bias_{side}"]
        state, out = np.zeros((x.shape[1], STATE), np.float32), np.empty((*x.shape[:2], STATE), np.float32)
        for t in range(len(x)) if side == "forth" else range(len(x) - 1, -1, -1):
            gates = _sigmoid(given[t, :, : 2 * STATE] + state @ w[f"gates_{side}"])
            update, reset = gates[:, :STATE], gates[:, STATE:]
            candidate = np.tanh(given[t, :, 2 * STATE :] + (reset * state) @ w[f"state_{side}"])
            if trace is not None:
                trace.append((t, state, update, reset, candidate))
            state = state + update * (candidate - state)
            out[t] = state
        return out

    def scores(self, x: np.ndarray, present: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """The probability of each window; ``present`` marks steps with words."""
        w = self.weights
        steps = {side: [] for side in ("forth", "back")} if trace is not None else {}
        h = np.concatenate([self.states(x, side, steps.get(side)) for side in ("forth", "back")], 2)
        energy = np.where(present, h @ w["attention"], -1e9)
        share = np.exp(energy - energy.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tb,tbh->bh", share, h)
        p = _sigmoid(pooled @ w["output"] + w["output_bias"][0])
        if trace is not None:
            trace |= {"steps": steps, "h": h, "share": share, "pooled": pooled}
        return p

    def gradients(self, x: np.ndarray, present: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean cross-entropy and its derivatives, back through time, by the
        weights and by the inputs."""
        w, trace = self.weights, {}
        p = self.scores(x, present, trace)
        error = (p - target) / len(p)
        h, share, pooled = trace["h"], trace["share"], trace["pooled"]
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["inputs"] = np.zeros_like(x)
        grads["output"], grads["output_bias"] = pooled.T @ error, error.sum(keepdims=True)
        to_pooled = error[:, None] * w["output"]
        to_share = np.einsum("bh,tbh->tb", to_pooled, h)
        to_energy = share * (to_share - (share * to_share).sum(0))
        grads["attention"] = np.einsum("tb,tbh->h", to_energy, h)
        to_h = share[:, :, None] * to_pooled + to_energy[:, :, None] * w["attention"]
        for k, side in enumerate(("forth", "back")):
            own, later = to_h[:, :, k * STATE : (k + 1) * STATE], 0.0
            for t, state, update, reset, candidate in reversed(trace["steps"][side]):
                d = own[t] + later
                to_candidate = d * update * (1 - candidate**2)
                to_update = d * (candidate - state) * update * (1 - update)
                through = to_candidate @ w[f"state_{side}"].T
                to_reset = through * state * reset * (1 - reset)
                to_gates = np.concatenate([to_update, to_reset], 1)
                grads[f"state_{side}"] += (reset * state).T @ to_candidate
                grads[f"gates_{side}"] += state.T @ to_gates
                both = np.concatenate([to_gates, to_candidate], 1)
                grads[f"in_{side}"] += x[t].T @ both
                grads[f"bias_{side}"] += both.sum(0)
                grads["inputs"][t] += both @ w[f"in_{side}"].T
                later = d * (1 - update) + through * reset + to_gates @ w[f"gates_{side}"].T
        loss = -np.mean(np.where(target == 1, np.log(p + 1e-9), np.log(1 - p + 1e-9)))
        return float(loss), grads


def new_network(inputs: Inputs | None, seed: int = 1) -> GatedNetwork:
    rng = np.random.default_rng(seed)
    sizes = {"attention": (2 * STATE,), "output": (2 * STATE,), "output_bias": (1,)}
    for side in ("forth", "back"):
        sizes |= {f"in_{side}": (INPUTS, 3 * STATE), f"bias_{side}": (3 * STATE,),
                  f"gates_{side}": (STATE, 2 * STATE), f"state_{side}": (STATE, STATE)}
    return GatedNetwork(inputs, {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in sizes.items()})


def _windows(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every window, words in it, and the text that it belongs to."""
    counts = np.diff(at)
    per_text = np.maximum(1, -(-np.maximum(counts - (WINDOW - STRIDE), 0) // STRIDE))
    owner = np.repeat(np.arange(len(counts)), per_text)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    return at[owner] + number * STRIDE, np.clip(counts[owner] - number * STRIDE, 0, WINDOW), owner


def _steps(values: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    present = np.arange(WINDOW)[:, None] < size
    index = np.minimum(begin + np.arange(WINDOW)[:, None], max(len(values) - 1, 0))
    x = values[index] if len(values) else np.zeros((WINDOW, len(begin), INPUTS), np.float32)
    return np.where(present[:, :, None], x, np.float32(0)), present


def _weights(keys: np.ndarray, toxic: np.ndarray, n_toxic: int, n_clean: int) -> tuple[np.ndarray, np.ndarray]:
    """For every key its logarithmic odds of being in toxic texts, shrunk
    towards 0 where few texts hold it; ``toxic`` is the class of each text."""
    found, place = np.unique(keys, return_inverse=True)
    bad, good = np.bincount(place, toxic), np.bincount(place, 1 - toxic)
    odds = np.log((bad + 1) / (n_toxic + 2)) - np.log((good + 1) / (n_clean + 2))
    return found, (odds * (bad + good) / (bad + good + 10)).astype(np.float32)


def _counted(keys_of, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct keys, and the number of their text."""
    keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for row in range(len(texts)):
        found = np.unique(keys_of(texts.slice(row, 1)))
        keys.append(found.astype(np.uint64))
        owners.append(np.full(len(found), row))
    return np.concatenate(keys), np.concatenate(owners)


def _sums(places: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """The sum of the rows at each place."""
    return np.stack([np.bincount(places, column, count) for column in values.T], 1).astype(np.float32)


def fit(texts: list[str], toxic: list[int], epochs: int = 8, seed: int = 1) -> GatedNetwork:
    """Fit on the windows of labelled texts.

    A label says only that some window is toxic, so a toxic text gives the
    window whose words are most suspicious; a clean text gives that one and a
    random one.
    """
    rng = np.random.default_rng(seed)
    y = np.array(toxic, float)
    array = pa.array(texts, pa.string())
    n_toxic, n_clean = int(y.sum()), int(len(y) - y.sum())

    keys, owners = _counted(lambda text: hash_words(text, PUNCTUATION)[0], array)
    words, odds = _weights(keys, y[owners], n_toxic, n_clean)
    sure = np.abs(odds) > 0.5
    keys, owners = _counted(_trigrams, array)
    found, weight = _weights(keys, y[owners], n_toxic, n_clean)

    def vectors(count: int, first: np.ndarray, places: np.ndarray | slice) -> np.ndarray:
        made = rng.normal(0, 0.1, (count, VECTOR)).astype(np.float32)
        made[:, 0] = 0
        made[places, 0] = first
        return made

    inputs = Inputs(
        np.append(words[sure], np.uint64(2**64 - 1)), vectors(int(sure.sum()) + 1, odds[sure], slice(0, -1)),
        vectors(TRIGRAMS, weight, found.astype(np.int64)))
    inputs.word_vectors[-1] = 0
    net = new_network(inputs, seed)

    # Of each text only the chosen windows stay: their words' numbers and letter triples.
    windows, targets = [], []
    for row in range(len(array)):
        text = array.slice(row, 1)
        numbers, at = inputs.numbers(text)
        begin, size, _ = _windows(at)
        heat = [inputs.word_vectors[numbers[b : b + s], 0].max(initial=0) for b, s in zip(begin, size)]
        chosen = [int(np.argmax(heat))] + ([int(rng.integers(len(begin)))] if not y[row] else [])
        starts, ends = word_bounds(text, PUNCTUATION)
        trigrams = _trigrams(text)
        for i in chosen:
            own = slice(begin[i], begin[i] + size[i])
            windows.append((numbers[own], ends[own] - starts[own], trigrams[spread(starts[own], ends[own] - starts[own])]))
            targets.append(y[row])
    targets = np.array(targets)

    trained = {**net.weights, "words": inputs.word_vectors, "trigrams": inputs.trigram_vectors}
    first, second = ({k: np.zeros_like(v) for k, v in trained.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 64)):
            numbers, lengths, trigrams = (np.concatenate(x) for x in zip(*(windows[i] for i in batch)))
            size = np.array([len(windows[i][0]) for i in batch])
            word = np.repeat(np.arange(len(numbers)), lengths)
            values = np.ones((len(numbers), INPUTS), np.float32)
            values[:, :VECTOR] = inputs.word_vectors[numbers]
            values[:, VECTOR:-1] = _sums(word, inputs.trigram_vectors[trigrams], len(numbers)) / lengths[:, None]
            x, present = _steps(values, np.cumsum(size) - size, size)
            _, grads = net.gradients(x, present, targets[batch])
            back = grads.pop("inputs").transpose(1, 0, 2)[present.T]
            grads["words"] = _sums(numbers, back[:, :VECTOR], len(inputs.words))
            grads["trigrams"] = _sums(trigrams, (back[:, VECTOR:-1] / lengths[:, None])[word], TRIGRAMS)
            grads["words"][-1] = 0
            step += 1
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                rate = 0.01 / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                trained[k] -= (rate * first[k]).astype(np.float32)
    return net


def score_texts(texts: pa.Array, net: GatedNetwork) -> np.ndarray:
    out = np.zeros(len(texts))
    for row, part in chunks(texts, 1 << 19):
        values, at = net.inputs.of(part)
        begin, size, owner = _windows(at)
        for some in np.array_split(np.arange(len(owner)), max(1, len(owner) // 2048)):
            x, present = _steps(values, begin[some], size[some])
            np.maximum.at(out, row + owner[some], net.scores(x, present))
    return out


def fit_on_labelled(labelled: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id") -> GatedNetwork | None:
    """Fit on about ``SAMPLE`` labelled texts of each class; None without both."""
    usable = labelled.where(F.col(toxic).isin(0, 1))
    rows = sample_per_label(usable.select(key, text, toxic), toxic, key, SAMPLE, "toxicity", lambda df: df.select(text, toxic))
    rows.sort()
    return fit([r[0] for r in rows], [r[1] for r in rows]) if len({r[1] for r in rows}) == 2 else None


def score_toxicity(docs: DataFrame, net: GatedNetwork | None, text: str = "text") -> DataFrame:
    """Add ``score``, 0 to 1, to every document; 0 where no network could be fitted."""
    docs = docs.drop("score")
    if net is None:
        return docs.withColumn("score", F.lit(0.0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(np.clip(score_texts(batch.column(text), net), 0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema, *StructType.fromDDL("score double")]))
