"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length. In each window, filters of several widths slide over the embedded
bytes; the strongest response of every filter feeds a softmax over the languages. The probabilities of a text's
windows are averaged by length, so the whole text counts. The network is trained here with numpy on a bounded
sample of labelled texts and applied to batches of windows inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.rows import packed, unpacked

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
DIMENSIONS = 6
BATCH, AT_ONCE = 64, 16
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"
#: The probability from which a predicted language replaces another one that a text is labelled with.
SURE = 0.95
#: The most labelled texts per language, and in all, that training uses, and the characters of each.
PER_LANGUAGE, IN_ALL, SNIPPET = 600, 20_000, 600


def windows(text: str) -> np.ndarray:
    """The bytes of a text in rows of ``WINDOW``; A-Z as a-z, the last row filled up with zeros."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    rows = -(-len(data) // WINDOW)
    padded = np.zeros(rows * WINDOW, np.uint8)
    padded[: len(data)] = data
    return padded.reshape(rows, WINDOW)


@dataclass
class ByteNetwork:
    """Embedding, filters (all widths side by side, shorter ones filled up with zeros) and softmax weights."""

    labels: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def _patches(self, rows: np.ndarray) -> np.ndarray:
        x = self.embedding[np.pad(rows, ((0, 0), (0, max(WIDTHS) - 1)))]
        view = np.lib.stride_tricks.sliding_window_view(x.reshape(len(rows), -1), max(WIDTHS) * DIMENSIONS, axis=1)
        return view[:, ::DIMENSIONS]

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every filter's strongest response, at least 0, in each window."""
        patches = self._patches(rows)
        return patches, (patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(*patches.shape[:2], -1)

    @cached_property
    def pair_tables(self) -> list[np.ndarray]:
        """What every pair of bytes adds to the filters' responses, at each second place under a filter."""
        single = [self.embedding @ f for f in self.filters.reshape(-1, DIMENSIONS, self.filters.shape[1])]
        return [(a[:, None] + b).reshape(1 << 16, -1) for a, b in zip(single[::2], single[1::2], strict=True)]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """The probability of every language in each window."""
        parts = []
        for i in range(0, len(rows), AT_ONCE):
            octets = np.pad(rows[i : i + AT_ONCE], ((0, 0), (0, max(WIDTHS)))).astype(np.int32)
            pairs = octets[:, :-1] << 8 | octets[:, 1:]
            found = sum(t.take(pairs[:, 2 * k : 2 * k + WINDOW], axis=0) for k, t in enumerate(self.pair_tables))
            parts.append(np.maximum(found.max(1), 0))
        return softmax(np.concatenate(parts) @ self.weights + self.bias)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a whole text and its probability; ``und`` and 0 without any letter."""
        if not text or not self.labels or not LETTER.search(text):
            return UNKNOWN, 0.0
        rows = windows(text)
        filled = np.count_nonzero(rows, axis=1) + 1e-9
        mean = filled @ self.probabilities(rows) / filled.sum()
        best = int(mean.argmax())
        return self.labels[best], min(1.0, float(mean[best]))


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


def train(texts: list[str], languages: list[str], epochs: int = 12, rate: float = 0.01, seed: int = 1) -> ByteNetwork:
    """Fits a network by Adam on one window of each text per epoch, a third of them cut short.

    Rare languages weigh as much as frequent ones. Without texts the network knows no language.
    """
    labels = sorted(set(languages))
    random = np.random.default_rng(seed)
    size = FILTERS * len(WIDTHS)
    used = np.concatenate([np.repeat((np.arange(max(WIDTHS)) < w)[:, None], FILTERS, 1) for w in WIDTHS], 1)
    used = np.repeat(used, DIMENSIONS, 0)
    normal = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
    net = ByteNetwork(labels, normal(256, DIMENSIONS, scale=0.5), normal(*used.shape, scale=0.3) * used,
                      normal(size, len(labels), scale=0.1), np.zeros(len(labels), np.float32))
    if not labels:
        return net
    target = np.searchsorted(labels, languages)
    weight = (1 / np.bincount(target))[target]
    data = [np.frombuffer(t.encode().lower(), np.uint8) for t in texts]
    parameters = [net.embedding, net.filters, net.weights, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs):
        rows = np.zeros((len(data), WINDOW), np.uint8)
        for row, text in zip(rows, data, strict=True):
            length = WINDOW if random.random() < 2 / 3 else int(random.integers(12, WINDOW))
            start = int(random.integers(0, max(1, len(text) - length + 1)))
            piece = text[start : start + length]
            row[: len(piece)] = piece
        order = random.permutation(len(rows))
        for chosen in np.split(order, range(BATCH, len(order), BATCH)):
            patches, found = net.responses(rows[chosen])
            place = found.argmax(1)
            pooled = np.maximum(np.take_along_axis(found, place[:, None], 1)[:, 0], 0)
            wrong = softmax(pooled @ net.weights + net.bias)
            wrong[np.arange(len(chosen)), target[chosen]] -= 1
            wrong *= (weight[chosen] / weight[chosen].sum())[:, None]
            back = (wrong @ net.weights.T) * (pooled > 0)
            patch = patches[np.arange(len(chosen))[:, None], place]
            toward = (back[:, :, None] * net.filters.T).reshape(len(chosen), size, max(WIDTHS), DIMENSIONS)
            d_embedding = np.zeros_like(net.embedding)
            octets = np.pad(rows[chosen], ((0, 0), (0, max(WIDTHS) - 1)))
            at = place[:, :, None] + np.arange(max(WIDTHS))
            np.add.at(d_embedding, octets[np.arange(len(chosen))[:, None, None], at], toward)
            gradients = [d_embedding, np.einsum("nf,nfp->pf", back, patch) * used, pooled.T @ wrong, wrong.sum(0)]
            step += 1
            for p, g, (m, v) in zip(parameters, gradients, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_language_network(docs: DataFrame, text: str = "text", language: str = "lang") -> ByteNetwork:
    """Trains on labelled texts of ``docs``: at most ``PER_LANGUAGE`` per language and ``IN_ALL`` in all.

    They are chosen by a hash of the text, and ``SNIPPET`` characters are used from a place that the hash picks.
    Copies of a text count once per language, so they can't take the places of other texts.
    Rows without a language or a letter teach nothing.
    """
    chance = F.xxhash64(text)
    start = F.pmod(chance, F.greatest(F.length(text) - SNIPPET, F.lit(1))).cast("int") + 1
    rows = docs.where(F.col(language).isNotNull() & F.rlike(text, F.lit(r"\p{L}"))).select(
        F.col(language).alias("language"), F.substr(text, start, F.lit(SNIPPET)).alias("piece"), chance.alias("chance"))
    place = F.row_number().over(Window.partitionBy("language").orderBy("chance"))
    distinct = rows.select("language", "chance").distinct().withColumn("place", place)
    chosen = distinct.where(F.col("place") <= PER_LANGUAGE).orderBy("place", "language").limit(IN_ALL)
    pieces = rows.join(F.broadcast(chosen), ["language", "chance"]).groupBy("place", "language").agg(F.min("piece").alias("piece"))
    sample = pieces.orderBy("place", "language").collect()
    return train([r.piece for r in sample], [r.language for r in sample])


def predicted_language(text: Column, network: ByteNetwork) -> Column:
    """``struct<lang_pred: string, score: double>`` for a text column; ``und`` and 0 for null or no letter."""

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [network.predict(x.as_py()) for x in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return predict(text)


def identified_documents(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """The rows of ``docs`` whose text is in a language: null texts and texts without a letter go.

    The language of every text is predicted. ``lang`` takes it where it is null, or stays null if the network knows
    none. A given label only gives way to another language that has at least the probability ``SURE``. Other columns
    stay as they are, whatever their names. Repeated rows all stay; an empty table stays empty.
    """
    rows = packed(docs).where(F.rlike("row.text", F.lit(r"\p{L}")))
    rows = rows.select("row", predicted_language(F.col("row.text"), network).alias("found"))
    known = F.nullif("found.lang_pred", F.lit(UNKNOWN))
    sure = F.when(F.col("found.score") >= SURE, known)
    return unpacked(rows, docs, lang=F.coalesce(sure, "row.lang", known))
