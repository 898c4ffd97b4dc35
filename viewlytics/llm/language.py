"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in both directions and gives every position a probability for each language; a
document's probabilities are their mean over all its positions. It is trained here, in numpy, by backpropagation
through time on extracts of labelled documents.

Gates and states use x / (1 + |x|), which has the shape of a sigmoid and costs a fraction of it. Long texts are read
in windows that start from an empty state, each at most ``WINDOW`` bytes; every byte of every text is read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.llm.words import text_bytes

WINDOW = 128
# Windows worked on together; their states stay in the processor's cache.
TOGETHER = 2048
UNKNOWN = "und"


def _soft(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), in place."""
    scale = np.abs(x)
    scale += 1
    x /= scale
    return x


@dataclass
class Network:
    """``inputs`` (2, 3h, 256) and ``state`` (2, 3h, h) of each direction; ``out`` (languages, 2h) and ``bias``."""

    languages: list[str]
    inputs: np.ndarray
    state: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.out, self.bias]

    def read(self, codes: np.ndarray, way: int, trace: list | None = None) -> np.ndarray:
        """States (steps, h, windows) of one direction over ``codes`` (steps, windows). ``trace`` gets the steps."""
        steps, n = codes.shape
        h = self.state.shape[2]
        inputs, weights = self.inputs[way], self.state[way]
        states = np.empty((steps, h, n), dtype=np.float32)
        now = np.zeros((h, n), dtype=np.float32)
        given, own = np.empty((2, 3 * h, n), dtype=np.float32)
        for t in range(steps)[::-1 if way else 1]:
            np.take(inputs, codes[t], axis=1, out=given, mode="clip")
            np.matmul(weights, now, out=own)
            gates = given[:2 * h]
            gates += own[:2 * h]
            _soft(gates)
            gates *= 0.5
            gates += 0.5
            fresh = own[2 * h:]
            if trace is not None:
                trace.append((t, now, gates.copy(), fresh.copy()))
            fresh *= gates[h:]
            fresh += given[2 * h:]
            _soft(fresh)
            after = states[t]
            np.subtract(now, fresh, out=after)
            after *= gates[:h]
            after += fresh
            if trace is not None:
                trace[-1] += (fresh.copy(),)
            now = after
        return states

    def label(self, codes: np.ndarray) -> np.ndarray:
        """Probabilities (steps, languages, windows) at every position."""
        h = self.state.shape[2]
        scores = np.matmul(self.out[:, :h], self.read(codes, 0))
        scores += np.matmul(self.out[:, h:], self.read(codes, 1))
        scores += self.bias[:, None]
        np.exp(np.minimum(scores, 60, out=scores), out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, codes: np.ndarray, weight: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over positions. ``weight`` (steps, windows), ``truth`` (windows)."""
        h = self.state.shape[2]
        traces: tuple[list, list] = ([], [])
        both = np.concatenate([self.read(codes, way, traces[way]) for way in (0, 1)], axis=1)
        scores = np.matmul(self.out, both) + self.bias[:, None]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = scores / scores.sum(axis=1, keepdims=True)
        error[:, truth, np.arange(len(truth))] -= 1
        error *= (weight / weight.sum())[:, None, :]
        out = np.tensordot(error, both, axes=([0, 2], [0, 2]))
        back = np.matmul(self.out.T, error)
        inputs, state = np.zeros_like(self.inputs), np.zeros_like(self.state)
        for way in (0, 1):
            carried = np.zeros((h, codes.shape[1]), dtype=np.float32)
            pushes = np.empty((len(codes), 3 * h, codes.shape[1]), dtype=np.float32)
            for t, before, gates, own, fresh in reversed(traces[way]):
                carried = carried + back[t, way * h:(way + 1) * h]
                keep, reset = gates[:h], gates[h:]
                to_fresh = carried * (1 - keep) * (1 - np.abs(fresh)) ** 2
                push = pushes[t]
                push[:h], push[h:2 * h], push[2 * h:] = carried * (before - fresh), to_fresh * own, to_fresh
                push[:2 * h] *= 0.5 * (1 - np.abs(2 * gates - 1)) ** 2
                carried = carried * keep
                push_state = push.copy()
                push_state[2 * h:] *= reset
                state[way] += push_state @ before.T
                carried += self.state[way].T @ push_state
            flat = codes.ravel()
            for row in range(3 * h):
                inputs[way, row] = np.bincount(flat, weights=pushes[:, row].ravel(), minlength=256)
        return [inputs, state, out, error.sum(axis=(0, 2))]


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows: (start, length, text). A text's last window may be shorter."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    text = np.repeat(np.arange(len(lengths)), counts)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    return offsets[text] + begin, np.minimum(WINDOW, lengths[text] - begin), text


def _codes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes (steps, windows), zero after a window's end, and which of them are real."""
    step = np.arange(int(lengths.max()))[:, None]
    real = step < lengths
    return np.where(real, data[np.minimum(starts + step, len(data) - 1)], 0).astype(np.intp), real


def train(texts: list[str], labels: list[str], hidden: int = 8, rounds: int = 250, batch: int = 160,
          seed: int = 0) -> Network:
    """Fit a network to labelled texts with Adam. Every language is drawn equally often."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(raw) or b"\0", dtype=np.uint8)
    starts, lengths, text = windows(data, np.cumsum([0, *map(len, raw)]))
    truth = np.searchsorted(languages, labels)[text] if len(text) else np.zeros(0, dtype=np.int64)
    by_language = [np.flatnonzero(truth == i) for i in range(len(languages))]

    def weights(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    network = Network(languages, 8 * weights(2, 3 * hidden, 256), weights(2, 3 * hidden, hidden),
                      weights(len(languages), 2 * hidden), np.zeros(len(languages), dtype=np.float32))
    present = [rows for rows in by_language if len(rows)]
    if len(languages) < 2 or not present:
        return network
    means, squares = ([np.zeros_like(w) for w in network.weights] for _ in range(2))
    for turn in range(1, rounds + 1):
        drawn = np.concatenate([random.choice(rows, -(-batch // len(present))) for rows in present])
        # Some short windows teach the network what a text's end looks like.
        cut = np.where(random.random(len(drawn)) < 0.2, random.integers(8, WINDOW, len(drawn)), WINDOW)
        codes, real = _codes(data, starts[drawn], np.minimum(lengths[drawn], cut))
        rate = 0.02 * min(1.0, 2 * (1 - turn / (rounds + 1)))
        for w, g, mean, square in zip(network.weights, network.gradients(codes, real.astype(np.float32), truth[drawn]),
                                      means, squares):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= rate * mean / (1 - 0.9 ** turn) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return network


def predict(network: Network, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest language of each text and its mean probability over the text's bytes."""
    starts, lengths, text = windows(data, offsets)
    sums = np.zeros((len(offsets) - 1, len(network.languages)))
    order = np.argsort(-lengths, kind="stable")
    for at in range(0, len(order), TOGETHER):
        own = order[at:at + TOGETHER]
        codes, real = _codes(data, starts[own], lengths[own])
        found = network.label(codes)
        found *= real[:, None, :]
        pooled = found.sum(axis=0)
        for language in range(len(network.languages)):
            sums[:, language] += np.bincount(text[own], weights=pooled[language], minlength=len(sums))
    sums /= np.maximum(np.diff(offsets), 1)[:, None]
    best = sums.argmax(axis=1)
    return best, np.minimum(sums[np.arange(len(sums)), best], 1.0)


def training_extracts(documents: DataFrame, eligible: Column, each: int = 300, length: int = 512) -> DataFrame:
    """At most ``each`` extracts of ``length`` characters for each language: lang, text.

    Documents and places are chosen by hash among those that ``eligible`` marks and that hold letters.
    """
    place = F.xxhash64("doc_id", F.lit(7))
    longest = F.greatest(F.length("text") - length, F.lit(0)) + 1
    by_place = Window.partitionBy("lang").orderBy("place", "text")
    return (
        documents.where(eligible & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", place.alias("place"),
                F.substring("text", (F.pmod(place, longest) + 1).cast("int"), F.lit(length)).alias("text"))
        .withColumn("n", F.row_number().over(by_place)).where(F.col("n") <= each).select("lang", "text")
    )


def fit(documents: DataFrame, eligible: Column, each: int = 300) -> Network:
    """Train on extracts of ``documents`` (doc_id, text, lang). The driver gets ``each`` per language at most."""
    rows = sorted(map(tuple, training_extracts(documents, eligible, each).collect()))
    return train([text for _, text in rows], [lang for lang, _ in rows])


def language_of(text: Column, network: Network) -> Column:
    """A struct (lang, score) for a text column. A text that is null or has no letter is ``und`` with score 0."""
    @F.arrow_udf("struct<lang:string,score:double>")
    def classify(column: pa.Array) -> pa.Array:
        best, score = predict(network, *text_bytes(column))
        return pa.StructArray.from_arrays([pa.array(network.languages).take(pa.array(best)), pa.array(score)],
                                          ["lang", "score"])

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not network.languages:
        return none
    return F.when(text.rlike(r"\p{L}"), classify(F.coalesce(text, F.lit("")))).otherwise(none)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of their id, which training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` (doc_id, text, lang): doc_id, held_out, lang_pred, score.

    Learns from the rows that are not held out. Null ids are not held out; repeated rows and other columns make no
    difference; without any labelled text everything is ``und``.
    """
    network = fit(documents, ~is_held_out(F.col("doc_id")))
    return (documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                             language_of(F.col("text"), network).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
