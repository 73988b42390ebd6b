"""Choosing the rows a text classifier learns from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts in which the ids of one label are ranked before they are ranked together.
PARTS = 64


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of the ids that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(texts: DataFrame, labels: DataFrame, per_label: int) -> list[tuple[str, object]]:
    """At most ``per_label`` (text, label) pairs of every label, the same on every run.

    ``texts`` has the columns id and text, ``labels`` id and label. Ids are
    ranked by their hash before any text is read, so only the sample's texts
    reach the driver.
    """
    chosen = (
        labels.where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~held_out("id"))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    # First within parts of a label, so that no task ranks all ids of a common one.
    for part in (F.pmod(F.xxhash64("id"), F.lit(PARTS)), F.lit(0)):
        rank = F.row_number().over(Window.partitionBy("label", part).orderBy(F.xxhash64("id"), "id"))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= per_label).drop("rank")
    rows = texts.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    return [(row.text or "", row.label) for row in sorted(rows.collect(), key=lambda row: row.id)]


class Adam:
    """Gradient steps with a rate of their own for every parameter."""

    def __init__(self, parameters: list[np.ndarray], rate: float) -> None:
        self.parameters, self.rate, self.step = parameters, rate, 0
        self.mean = [np.zeros_like(p) for p in parameters]
        self.square = [np.zeros_like(p) for p in parameters]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for p, g, m, s in zip(self.parameters, gradients, self.mean, self.square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(s / (1 - 0.999**self.step)) + 1e-8)
