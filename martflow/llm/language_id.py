"""Language identification with a convolutional network over bytes.

Filters of two, three and four bytes slide over fixed-length windows of a
text; each filter's largest response in a window feeds a softmax over the
languages. A text's probabilities are the mean over all its windows. The
network is trained in numpy on a bounded sample and applied to Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from martflow.llm.learning import Adam, labelled_sample

WIDTHS = (2, 3, 4)
FILTERS = 8
WINDOW = 512
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    languages: list[str]
    #: One (width, 256, FILTERS) array per width.
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to the first and to the second pair of bytes, per pair, for all filters."""
        two, three, four = self.filters
        pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(65536, FILTERS)
        none = np.zeros((256, FILTERS), np.float32)
        first = np.hstack([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])])
        second = np.hstack([pair(none, none), pair(three[2], none), pair(four[2], four[3])])
        return first.astype(np.float32), second.astype(np.float32)


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of some texts: joined bytes, where each window starts, and its text.

    Every text is followed by zero bytes, which fill its last window.
    """
    gap = WINDOW + max(WIDTHS)
    data = np.frombuffer((b"\0" * gap).join([*texts, b""]), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.concatenate(([0], np.cumsum(sizes + gap)))[:-1]
    counts = np.maximum(1, -(-sizes // WINDOW))
    text = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return data, starts[text] + nth * WINDOW, text


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(
    sample: list[tuple[str, str]], epochs: int = 6, batch: int = 64, seed: int = 7, epoch_windows: int = 6000
) -> ByteNetwork | None:
    """Fit the network to (text, language) pairs; None without any text to learn from.

    An epoch sees at most ``epoch_windows`` windows of the texts, another draw each time.
    """
    sample = [(text.encode("utf-8", "replace"), language) for text, language in sample if text]
    if not sample:
        return None
    languages = sorted({language for _, language in sample})
    data, starts, text = windows_of([t for t, _ in sample])
    target = np.array([languages.index(language) for _, language in sample])[text]
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    adam = Adam([*filters, weights, bias], 0.01)
    for _ in range(epochs):
        order = rng.permutation(len(starts))[:epoch_windows]
        for chosen in (order[i : i + batch] for i in range(0, len(order), batch)):
            x = data[starts[chosen][:, None] + np.arange(WINDOW + max(WIDTHS))]
            pooled, where = [], []
            for f in filters:
                response = sum(f[k][x[:, k : k + WINDOW]] for k in range(len(f)))
                where.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, where[-1][:, None, :], 1)[:, 0])
            hidden = np.hstack(pooled)
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(chosen)), target[chosen]] -= 1
            error /= len(chosen)
            back = error @ weights.T
            gradients = []
            for n, (f, at) in enumerate(zip(filters, where, strict=True)):
                g = np.zeros_like(f)
                part = back[:, n * FILTERS : (n + 1) * FILTERS]
                for k in range(len(f)):
                    np.add.at(g[k], (np.take_along_axis(x, at + k, 1), np.arange(FILTERS)), part)
                gradients.append(g)
            adam.update([*gradients, hidden.T @ error, error.sum(axis=0)])
    return ByteNetwork(languages, filters, weights, bias)


def probabilities(
    network: ByteNetwork, tables: tuple[np.ndarray, np.ndarray], texts: list[bytes], windows: int = 256
) -> np.ndarray:
    """Mean language probabilities of every text over all its windows."""
    first, second = tables
    data, starts, text = windows_of(texts)
    pairs = data[:-1].astype(np.int32) << 8 | data[1:]
    total = np.zeros((len(texts), len(network.languages)))
    for i in range(0, len(starts), windows):
        at = starts[i : i + windows, None] + np.arange(WINDOW)
        response = first[pairs[at]]
        response += second[pairs[at + 2]]
        p = softmax(response.max(axis=1) @ network.weights + network.bias)
        np.add.at(total, text[i : i + windows], p)
    return total / total.sum(axis=1, keepdims=True)


def with_language(df: DataFrame, network: ByteNetwork | None, text_col: str = "text", into: str = "found") -> DataFrame:
    """The rows with one more column, a struct of ``lang_pred`` and ``score``.

    A NULL text and a text without a letter are ``und`` with score 0; so is
    every text if there was nothing to learn from.
    """
    text_at = df.columns.index(text_col)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network.pair_tables() if network else None
        for batch in batches:
            texts = batch.column(text_at).to_pylist()
            langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if network and t and any(map(str.isalpha, t))]
            for part in (known[i : i + 500] for i in range(0, len(known), 500)):
                p = probabilities(network, tables, [texts[i].encode("utf-8", "replace") for i in part])
                scores[part] = p.max(axis=1)
                for i, best in zip(part, p.argmax(axis=1), strict=True):
                    langs[i] = network.languages[best]
            found = pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang_pred", "score"])
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, into])

    found = StructType().add("lang_pred", "string").add("score", "double")
    return df.mapInArrow(apply, StructType([*df.schema, StructField(into, found)]))


def identify(df: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text as in ``with_language``: ``doc_id``, ``lang_pred`` and ``score``, one row per row."""
    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return with_language(rows, network).select("doc_id", "found.lang_pred", "found.score")


def learn_languages(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 400
) -> ByteNetwork | None:
    """Train on at most ``per_language`` texts of every language, none of them held out."""
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels = df.select(F.col(id_col).alias("id"), F.col(lang_col).alias("label"))
    return train(labelled_sample(texts, labels, per_language))
