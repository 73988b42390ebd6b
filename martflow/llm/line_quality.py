"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its evidence are measures of the line and of the
lines before and after it; neighbouring labels influence each other. A
document's quality is the mean probability of its lines to be good, weighted
by their length. The field is trained in numpy on a bounded sample of
labelled documents and of mixtures of them, in which neighbours differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.learning import Adam, held_out, labelled_sample
from martflow.llm.texts import span_hashes, words_of

#: Kinds of bytes counted per line; all others are letters.
KINDS = [b" \t\v\f\r", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>", b"|", b"!?", b".,;:", b"\n"]
_KIND = np.zeros(256, np.int64)
for _i, _kind in enumerate(KINDS, 1):
    _KIND[list(_kind)] = _i
MEASURES = len(KINDS) + 5


@dataclass
class Lines:
    """Lines of some consecutive texts, with the measures of each and of its neighbours."""

    rows: range
    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def lines_of(column: pa.Array) -> Iterator[Lines]:
    """Every text's lines; a text has at least one, which may be empty."""
    for words in words_of(column):
        data = words.data
        ends_of_text = np.zeros(len(words.bounds), np.int64)
        ends_of_text[:] = _offsets(words, column)
        breaks = np.flatnonzero(data == 10) + 1
        starts = np.sort(np.concatenate((breaks, ends_of_text[:-1])))
        # A text that follows a final line break begins where that break's empty line does.
        bounds = np.concatenate((np.searchsorted(breaks, ends_of_text[:-1], "left") + np.arange(len(words.rows)), [len(starts)]))
        sizes = np.diff(np.concatenate((starts, [len(data)])))
        n, kinds = len(starts), len(KINDS) + 1
        counts = np.bincount(np.repeat(np.arange(n) * kinds, sizes) + _KIND[data], minlength=n * kinds)
        counts = counts.reshape(n, kinds).astype(np.float32)
        hashes = words.hashes()
        line = np.searchsorted(starts, words.starts, "right") - 1
        again = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
        n_words = np.bincount(line, minlength=n).astype(np.float32)
        repeats = np.bincount(line[1:][again], minlength=n)
        text = np.repeat(np.arange(len(words.rows)), np.diff(bounds))
        key = span_hashes(data.astype(np.uint64) + np.uint64(1), starts, starts + sizes) ^ (text.astype(np.uint64) << np.uint64(40))
        _, first = np.unique(key, return_index=True)
        copies = np.ones(n, np.float32)
        copies[first] = 0
        own = np.column_stack(
            [
                counts / np.maximum(sizes, 1)[:, None],
                np.log1p(n_words) / 4,
                sizes / np.maximum(n_words, 1) / 10,
                repeats / np.maximum(n_words, 1),
                copies * (n_words > 0),
            ]
        ).astype(np.float32)
        before, after = np.zeros_like(own), np.zeros_like(own)
        joined = text[1:] == text[:-1]
        before[1:][joined] = own[:-1][joined]
        after[:-1][joined] = own[1:][joined]
        features = np.minimum(np.hstack([own, before, after, np.ones((n, 1), np.float32)]), 5)
        yield Lines(words.rows, features, sizes + 1.0, bounds)


def _offsets(words, column: pa.Array) -> np.ndarray:
    sizes = pa.compute.binary_length(column[words.rows.start : words.rows.stop]).fill_null(0).to_numpy(zero_copy_only=False)
    return np.concatenate(([0], np.cumsum(sizes)))


@dataclass
class LineField:
    #: Evidence for "good" per feature.
    weights: np.ndarray
    #: Log weight of each pair of neighbouring labels, bad first.
    links: np.ndarray
    #: Turn a document's mean into a probability: slope and offset of its log-odds.
    scale: np.ndarray


def marginals(field: LineField, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of every line, and the expected number of each label pair over all texts.

    Forward and backward messages of all texts advance together, line by line.
    """
    evidence = np.zeros((len(features), 2))
    evidence[:, 1] = features @ field.weights
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    first, counts = bounds[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), "left")
    forward, backward = evidence.copy(), np.zeros_like(evidence)

    def passed(message: np.ndarray, links: np.ndarray) -> np.ndarray:
        out = np.logaddexp(message[:, :1] + links[0], message[:, 1:] + links[1])
        return out - out.max(axis=1, keepdims=True)

    for t in range(1, len(active)):
        at = first[: active[t]] + t
        forward[at] += passed(forward[at - 1], field.links)
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        backward[at - 1] = passed(backward[at] + evidence[at], field.links.T)
    both = forward + backward
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))
    linked = np.ones(len(features), bool)
    linked[bounds[:-1]] = False
    at = np.flatnonzero(linked)
    pair = forward[at - 1][:, :, None] + field.links + (backward[at] + evidence[at])[:, None, :]
    pair = np.exp(pair - pair.max(axis=(1, 2), keepdims=True))
    return good, (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def mixtures(sample: list[tuple[str, int]], seed: int = 7) -> list[tuple[str, list[int]]]:
    """Texts of one label with lines of the other put in at one place, and the labels of all their lines."""
    rng = np.random.default_rng(seed)
    lines = [[text.split("\n") for text, label in sample if label == wanted] for wanted in (0, 1)]
    mixed = []
    for n in range(2 * min(map(len, lines))):
        host, guest = lines[n % 2][n // 2], lines[1 - n % 2][rng.integers(len(lines[1 - n % 2]))]
        at, start = rng.integers(len(host) + 1), rng.integers(len(guest))
        put_in = guest[start : start + rng.integers(1, 4)]
        labels = [n % 2] * at + [1 - n % 2] * len(put_in) + [n % 2] * (len(host) - at)
        mixed.append(("\n".join([*host[:at], *put_in, *host[at:]]), labels))
    return mixed


def train(
    sample: list[tuple[str, int]], good_share: float | None = None, steps: int = 120, penalty: float = 1e-3
) -> LineField | None:
    """Fit the field to (text, 0 or 1) pairs by its conditional likelihood.

    A text's label holds for all its lines. So that the field also learns where
    labels change, it sees the texts a second time with lines of others put in.
    ``good_share`` is the share of good documents outside the sample, to
    which the documents' scores are calibrated; the sample's own by default.
    """
    if not sample:
        return None
    sample = [(text or "", label) for text, label in sample]
    parts = list(lines_of(pa.array([text for text, _ in sample], pa.string())))
    mixed = mixtures(sample)
    whole, parts = parts, parts + list(lines_of(pa.array([text for text, _ in mixed], pa.string())))
    features = np.vstack([p.features for p in parts])
    shift = np.cumsum([0, *(len(p.features) for p in parts)])
    bounds = np.concatenate([*(p.bounds[:-1] + s for p, s in zip(parts, shift, strict=False)), [len(features)]])
    labels = np.array([float(label) for _, label in sample])
    own = np.repeat(labels, np.diff(bounds[: len(sample) + 1]))
    target = np.concatenate([own, *(np.array(lines, float) for _, lines in mixed)])
    inner = np.ones(len(features), bool)
    inner[bounds[:-1]] = False
    at = np.flatnonzero(inner)
    seen = np.bincount((2 * target[at - 1] + target[at]).astype(int), minlength=4).reshape(2, 2)
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)), np.array([1.0, 0.0]))
    adam = Adam([field.weights, field.links], 0.1)
    for _ in range(steps):
        good, pairs = marginals(field, features, bounds)
        adam.update(
            [
                features.T @ (good - target) / (len(bounds) - 1) + penalty * field.weights,
                (pairs - seen) / (len(bounds) - 1) + penalty * field.links,
            ]
        )
    means = log_odds(document_means(field, whole))
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    good_share = share if good_share is None else good_share
    weight = np.where(labels == 1, good_share / share, (1 - good_share) / (1 - share)) / len(labels)
    adam = Adam([field.scale], 0.05)
    for _ in range(400):
        error = (1 / (1 + np.exp(-(field.scale[0] * means + field.scale[1]))) - labels) * weight
        adam.update([np.array([error @ means, error.sum()]) + penalty * (field.scale - [1, 0])])
    return field


def document_means(field: LineField, parts: Iterable[Lines]) -> np.ndarray:
    """Length-weighted mean P(good) of every text's lines."""
    means = [np.zeros(0)]
    for lines in parts:
        good, _ = marginals(field, lines.features, lines.bounds)
        total = np.add.reduceat(good * lines.lengths, lines.bounds[:-1])
        means.append(total / np.add.reduceat(lines.lengths, lines.bounds[:-1]))
    return np.concatenate(means)


def document_scores(field: LineField, column: pa.Array) -> np.ndarray:
    """Calibrated probability of every text to be good."""
    means = document_means(field, lines_of(column))
    return 1 / (1 + np.exp(-(field.scale[0] * log_odds(means) + field.scale[1])))


def score_quality(
    df: DataFrame, field: LineField | None, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Quality of every text: ``doc_id``, ``score`` and ``predicted``, one row per row.

    A NULL or empty text is scored as one empty line. Without labelled texts
    to learn from every score is 0.5.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = document_scores(field, batch.column(1)) if field else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(apply, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def learn_quality(
    df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", per_label: int = 1200
) -> LineField | None:
    """Train on at most ``per_label`` good and as many bad texts, none of them held out."""
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(F.col("label").isin(0, 1))
    share = known.where(~held_out("id")).agg(F.avg("label")).first()[0]
    return train(labelled_sample(texts, known, per_label), share)
