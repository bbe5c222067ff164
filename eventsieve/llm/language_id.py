"""Language identification by a small byte convolutional network.

Texts are read whole, in windows of 256 bytes.  Filters two, three and four
bytes wide slide over a learned embedding of each window, their strongest
response anywhere in it is kept, and a softmax layer names the language.  A
text's language is the one with the highest mean probability over its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventsieve.llm.stored import small, stored
from eventsieve.llm.textbytes import TextBlock, blocks

WINDOW = 256
EMBEDDING = 6
FILTERS = {2: 12, 3: 12, 4: 12}
UNKNOWN = "und"

#: The network learns from at most this many texts of a language, and from at
#: most this many windows of a text, spread over all of it.
SAMPLE_TEXTS = 300
SAMPLE_WINDOWS = 6


def windows(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a block, and how many each text has; ends are padded
    with zero bytes."""
    counts = -(-np.diff(block.offsets) // WINDOW)
    first = np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(block.offsets[:-1], counts) + (np.arange(len(first)) - first) * WINDOW
    ends = np.minimum(starts + WINDOW, np.repeat(block.offsets[1:], counts))
    at = starts[:, None] + np.arange(WINDOW)
    padded = np.r_[block.data, np.uint8(0)]
    return padded[np.where(at < ends[:, None], at, len(block.data))], counts


class ByteNetwork:
    def __init__(self, n_labels: int, seed: int = 11) -> None:
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.weights = {"embedding": draw(256, EMBEDDING) * 8}
        for width, filters in FILTERS.items():
            self.weights[f"filter{width}"] = draw(width * EMBEDDING, filters)
            self.weights[f"bias{width}"] = np.zeros(filters, np.float32)
        self.weights["out"] = draw(sum(FILTERS.values()), n_labels)
        self.weights["out_bias"] = np.zeros(n_labels, np.float32)

    def _strips(self, embedded: np.ndarray, width: int) -> np.ndarray:
        """Every run of ``width`` embedded bytes as one flat row."""
        n, length, size = embedded.shape
        step = embedded.strides
        return np.lib.stride_tricks.as_strided(embedded, (n, length - width + 1, width * size), (step[0], step[1], step[2]))

    def forward(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
        """Label probabilities, pooled responses, and where each was strongest."""
        embedded = self.weights["embedding"][data]
        pooled, where = [], {}
        for width in FILTERS:
            response = self._strips(embedded, width) @ self.weights[f"filter{width}"]
            where[width] = response.argmax(axis=1) if self.training else None
            pooled.append(response.max(axis=1) + self.weights[f"bias{width}"])
        hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
        scores = hidden @ self.weights["out"] + self.weights["out_bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True), hidden, where

    training = False

    def _gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        chances, hidden, where = self.forward(data)
        error = chances.copy()
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        grads = {"out": hidden.T @ error, "out_bias": error.sum(axis=0), "embedding": np.zeros_like(self.weights["embedding"])}
        back = (error @ self.weights["out"].T) * (hidden > 0)
        done = 0
        for width, filters in FILTERS.items():
            part = back[:, done : done + filters]
            done += filters
            seen = data[np.arange(len(data))[:, None, None], where[width][..., None] + np.arange(width)]
            strips = self.weights["embedding"][seen].reshape(len(data), filters, -1)
            grads[f"filter{width}"] = np.einsum("nf,nfe->ef", part, strips)
            grads[f"bias{width}"] = part.sum(axis=0)
            to_bytes = (part[..., None] * self.weights[f"filter{width}"].T).reshape(*seen.shape, EMBEDDING)
            np.add.at(grads["embedding"], seen, to_bytes)
        return grads

    def fit(self, data: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 128, rate: float = 0.01, seed: int = 12) -> None:
        """Adam on batches that show every label equally often."""
        random = np.random.default_rng(seed)
        groups = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}
        self.training = True
        for t in range(1, steps + 1):
            rows = np.concatenate([random.choice(g, -(-batch // len(groups))) for g in groups])
            for name, grad in self._gradients(data[rows], labels[rows]).items():
                m, v = moments[name]
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                self.weights[name] -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-7)
        self.training = False


def _sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, at = batch.column("lang").to_pylist(), 0
        for block in blocks(batch.column("text")):
            data, counts = windows(block)
            first = np.cumsum(counts) - counts
            picks = [first[i] + np.unique(np.linspace(0, n - 1, SAMPLE_WINDOWS).astype(int)) for i, n in enumerate(counts) if n]
            owners = [names[at + i] for i, n in enumerate(counts) if n]
            rows = [(lang, data[k].tobytes()) for lang, ks in zip(owners, picks) for k in ks]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], names=["lang", "data"])
            at += len(block)


def train(labelled: DataFrame) -> tuple[list[str], ByteNetwork]:
    """Labels and network from ``(id, text, lang)``.

    Takes ``SAMPLE_TEXTS`` texts of each language, in an order fixed by their
    ids' hashes; rows without a text or language teach nothing.
    """
    order = W.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (
        labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("id", "lang")
        .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= SAMPLE_TEXTS).select("id").distinct()
    )
    texts = labelled.join(small(stored(chosen)), "id", "left_semi").filter("text IS NOT NULL AND lang IS NOT NULL")
    rows = texts.select("lang", "text").mapInArrow(_sample_windows, "lang string, data binary").toArrow()
    rows = rows.sort_by([("lang", "ascending"), ("data", "ascending")])
    names = sorted(set(rows["lang"].to_pylist()))
    network = ByteNetwork(max(1, len(names)))
    if len(names) > 1:
        data = np.frombuffer(b"".join(rows["data"].to_pylist()), np.uint8).reshape(-1, WINDOW)
        network.fit(data, np.searchsorted(names, rows["lang"].to_pylist()))
    return names, network


def language(text: str | Column, names: list[str], network: ByteNetwork) -> Column:
    """Struct of the language and its mean probability.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text if no language was learned.
    """
    text = F.col(text) if isinstance(text, str) else text

    def predict(texts: pa.Array) -> pa.Array:
        best, score = [], []
        for block in blocks(texts):
            data, counts = windows(block)
            chances = [network.forward(data[i : i + 64])[0] for i in range(0, len(data), 64)]
            total = np.zeros((len(data) + 1, len(names)))
            np.cumsum(np.concatenate(chances) if chances else total[1:], axis=0, out=total[1:])
            ends = np.cumsum(counts)
            mean = (total[ends] - total[ends - counts]) / np.maximum(counts, 1)[:, None]
            best += [names[i] for i in mean.argmax(axis=1)]
            score += np.clip(mean.max(axis=1), 0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score, pa.float64())], names=["lang", "score"])

    predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not names:
        return unknown
    return F.when(text.rlike(r"\p{L}"), F.arrow_udf(predict, "lang string, score double")(text)).otherwise(unknown)
