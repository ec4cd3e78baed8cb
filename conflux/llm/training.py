"""What the trained models share: splits by document, labelled samples and an optimiser."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_CHARS = 4000  # of a training text, from a place that its doc_id fixes


def held_out(parts: int, part: int) -> Column:
    """True for documents set aside for measuring: crc32 of the id's digits modulo ``parts`` is ``part``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def labelled_sample(documents: DataFrame, label: str, per_label: int, labels: DataFrame | None = None) -> list[tuple[str, object]]:
    """At most ``per_label`` (text, label) pairs of each label, spread evenly over all documents.

    ``label`` is a column of ``documents``, or of ``labels``, which names them by doc_id.
    A hash of each row decides, so the sample does not depend on the order of the
    table; rows that repeat a doc_id and its text count as one. One pass counts the
    labels, one takes the hashes of all their samples, and a last one looks up the
    texts: however many there are, only those of the sample are moved.
    """
    usable = documents.where(F.col("text").isNotNull() & (F.length("text") > 0)).withColumn("rank", F.xxhash64("doc_id", "text"))
    labelled = usable if labels is None else usable.select("doc_id", "rank").join(labels.select("doc_id", label), "doc_id")
    keys = labelled.where(F.col(label).isNotNull()).select(F.col(label).alias("label"), "rank")
    numbers = {r["label"]: r["count"] for r in keys.groupBy("label").count().collect()}
    if not numbers:
        return []
    shares = [F.when(F.col("label") == F.lit(value), int(min(1.0, 2 * per_label / n) * 1_000_000) + 1) for value, n in sorted(numbers.items())]
    thinned = keys.where(F.pmod("rank", F.lit(1_000_000)) < F.coalesce(*shares)).distinct()
    placed = thinned.withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy("rank"))).where(F.col("place") <= per_label)
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))) + 1
    excerpts = usable.select("rank", F.col("text").substr(start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"))
    sample = excerpts.join(F.broadcast(placed), "rank").dropDuplicates(["label", "place"])
    return [(r["text"], r["label"]) for r in sample.orderBy("label", "place").collect()]


class Adam:
    """Adaptive gradient steps on a dictionary of arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        norm = np.sqrt(sum(float((g * g).sum()) for g in gradients.values()))
        scale = min(1.0, 1.0 / (norm + 1e-9))
        for k, g in gradients.items():
            g = g * scale
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean = self.mean[k] / (1 - 0.9**self.steps)
            square = self.square[k] / (1 - 0.999**self.steps)
            self.weights[k] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
