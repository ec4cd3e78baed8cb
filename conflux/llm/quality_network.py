"""Score the quality of whole texts with a convolutional network over bytes.

Learned filters slide over every byte. Their strongest responses within each of
the overlapping chunks that cover the text feed a small layer that scores the
chunk, and the mean over all chunks gives the document's probability.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conflux.llm.batches import map_texts
from conflux.llm.training import Adam, held_out, labelled_sample

FILTERS, WIDTH, HIDDEN = 16, 4, 8
STEP = 32  # bytes
CHUNK = 4 * STEP
STRIDE = 3 * STEP
BLOCK = 65536  # bytes that the filters pass over at once


class ByteQualityModel:
    """``filters`` holds the response of each filter to each byte at each of its places."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights = {
            "filters": rng.normal(0, 0.5, (WIDTH, 256, FILTERS)).astype(np.float32),
            "inner": rng.normal(0, 0.3, (FILTERS, HIDDEN)).astype(np.float32),
            "inner_bias": np.zeros(HIDDEN, np.float32),
            "outer": rng.normal(0, 0.3, HIDDEN).astype(np.float32),
            "outer_bias": np.zeros(1, np.float32),
        }

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at every place of the last axis that has ``WIDTH`` bytes."""
        n = data.shape[-1] - WIDTH + 1
        total = self.weights["filters"][0][data[..., :n]]
        for k in range(1, WIDTH):
            total += self.weights["filters"][k][data[..., k : n + k]]
        return total

    def chunk_scores(self, pooled: np.ndarray) -> np.ndarray:
        inner = np.tanh(pooled @ self.weights["inner"] + self.weights["inner_bias"])
        return inner @ self.weights["outer"] + self.weights["outer_bias"]

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], float]:
        """Gradients of the mean cross-entropy over chunks, and that loss."""
        w, n = self.weights, len(chunks)
        responses = self.responses(chunks)
        best = responses.argmax(axis=1)
        pooled = np.take_along_axis(responses, best[:, None], axis=1)[:, 0]
        inner = np.tanh(pooled @ w["inner"] + w["inner_bias"])
        probability = 1 / (1 + np.exp(-(inner @ w["outer"] + w["outer_bias"])))
        error = (probability - labels).astype(np.float32) / n
        to_inner = error[:, None] * w["outer"] * (1 - inner**2)
        to_pooled = to_inner @ w["inner"].T
        filters = np.zeros_like(w["filters"])
        rows = np.arange(n)[:, None]
        for k in range(WIDTH):
            np.add.at(filters[k], (chunks[rows, best + k], np.arange(FILTERS)[None]), to_pooled)
        loss = -np.log(np.where(labels == 1, probability, 1 - probability) + 1e-12).mean()
        return {"filters": filters, "inner": pooled.T @ to_inner, "inner_bias": to_inner.sum(axis=0), "outer": inner.T @ error, "outer_bias": error.sum(keepdims=True)}, float(loss)

    def fit(self, texts: list[str], labels: list[int], steps: int = 800, batch: int = 256, seed: int = 2) -> ByteQualityModel:
        """Train on random chunks, each label equally often."""
        rng = np.random.default_rng(seed)
        data = [t.encode("utf-8", "surrogatepass").ljust(CHUNK) for t in texts]
        by_label = [[d for d, label in zip(data, labels, strict=True) if label == value] for value in (0, 1)]
        adam = Adam(self.weights, 0.02)
        for step in range(steps if all(by_label) else 0):
            chosen = rng.integers(0, 2, batch)
            chunks = np.empty((batch, CHUNK), np.uint8)
            for i, label in enumerate(chosen):
                text = by_label[label][rng.integers(len(by_label[label]))]
                chunks[i] = np.frombuffer(text, np.uint8, CHUNK, rng.integers(len(text) - CHUNK + 1))
            adam.rate = 0.02 * (1 - step / steps) + 0.001
            adam.step(self.gradients(chunks, chosen)[0])
        return self

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability of good quality of each text."""
        data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        chunks = np.array([1 + max(0, -(-(len(d) - CHUNK) // STRIDE)) for d in data])
        blocks = (chunks - 1) * 3 + 4
        joined = np.frombuffer(b"".join(d.ljust(int(b) * STEP) for d, b in zip(data, blocks, strict=True)) + b" " * (WIDTH - 1), np.uint8)
        # Places from which a filter would reach into the next text do not count.
        crossing = np.sort((np.cumsum(blocks)[:, None] * STEP - np.arange(1, WIDTH)).ravel())
        pooled = []
        for start in range(0, len(joined) - WIDTH + 1, BLOCK):
            responses = self.responses(joined[start : start + BLOCK + WIDTH - 1])
            responses[crossing[slice(*np.searchsorted(crossing, [start, start + BLOCK]))] - start] = -np.inf
            pooled.append(responses.reshape(-1, STEP, FILTERS).max(axis=1))
        pooled = np.concatenate(pooled)
        first_block = np.repeat(np.cumsum(blocks) - blocks, chunks)
        first_chunk = np.cumsum(chunks) - chunks
        at = first_block + 3 * (np.arange(chunks.sum()) - np.repeat(first_chunk, chunks))
        scores = self.chunk_scores(np.maximum(np.maximum(pooled[at], pooled[at + 1]), np.maximum(pooled[at + 2], pooled[at + 3])))
        return 1 / (1 + np.exp(-np.add.reduceat(scores.astype(np.float64), first_chunk) / chunks))


def train(documents: DataFrame, labels: DataFrame, per_label: int = 1500) -> ByteQualityModel:
    """Fit on at most ``per_label`` labelled texts of either quality."""
    sample = labelled_sample(documents, "quality", per_label, labels)
    return ByteQualityModel().fit([t for t, _ in sample], [int(q) for _, q in sample])


def score_quality(documents: DataFrame, model: ByteQualityModel) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) for every row.

    Null texts are scored as empty ones. Other columns are not looked at.
    """
    scored = map_texts(documents, lambda: lambda texts: [model.score(texts)], "score double", keep={"held_out": held_out(3, 1)})
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def grade_documents(documents: DataFrame, labels: DataFrame, per_label: int = 1500) -> DataFrame:
    """Train on the labelled documents that are not held out, then score every document."""
    return score_quality(documents, train(documents.where(~held_out(3, 1)), labels, per_label))
