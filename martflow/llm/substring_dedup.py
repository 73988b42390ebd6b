"""Removing passages that a corpus repeats, from half-length windows to whole ones.

Windows of half the length are compared first, and only where one is repeated
are the windows of full length built and compared. Per window of full length
one half-length window stands in: the one with the smallest hash, which equal
windows share. Consecutive windows with the same stand-in form a run. If all
runs of a repeated stand-in read the same, all their windows are repeated;
only where runs differ are windows compared one by one. Either way two
64-bit hashes must agree, so that chance matches stay out of reach of any
corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.texts import Words, mixed, span_hashes, words_of

WINDOW = 35


def lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    done = 1
    while 2 * done <= size:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[: len(values) - (size - done)], values[size - done :]) if done < size else values


def runs_of(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, stand-in, content hash and self-overlap of every run."""
    half = (window + 1) // 2
    shift = window - half
    text = np.repeat(np.arange(len(words.rows)), np.diff(words.bounds))[: max(0, len(words.starts) - window + 1)]
    starts = np.flatnonzero(np.arange(len(text)) + window <= words.bounds[1:][text])
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool),)
    hashes = words.hashes()
    halves = np.arange(len(hashes) - half + 1)
    halves = span_hashes(hashes, halves, halves + half)
    every = lowest(halves, shift + 1)
    stand_in, text = every[starts], text[starts]
    new = np.concatenate(([True], (stand_in[1:] != stand_in[:-1]) | (text[1:] != text[:-1])))
    first = np.flatnonzero(new)
    sizes = np.diff(np.concatenate((first, [len(starts)])))
    content = span_hashes(hashes, starts[first], starts[first] + sizes + window - 1)
    # A run can hold a window twice only if its stand-in occurs in it twice: two
    # chosen halves in a row are then equal. Runs near such a pair are marked.
    padded = np.concatenate((np.zeros(shift, np.uint64), every, np.zeros(shift, np.uint64)))
    chosen = np.flatnonzero(~lowest(~padded, shift + 1) == halves)
    again = chosen[1:][halves[chosen[1:]] == halves[chosen[:-1]]]
    near = np.zeros(len(hashes) + 1, bool)
    for back in range(-1, 2 * shift + 3):
        near[np.clip(again - back, 0, len(hashes))] = True
    overlaps = np.logical_or.reduceat(near[starts], first)
    return text[first], starts[first], sizes, stand_in[first], content, overlaps


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def packed(keyed: DataFrame) -> DataFrame:
    """(doc_id, text, key) with compressed texts, which take half the room in a shuffle."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            texts = (text.as_buffer() for text in batch.column(1).cast(pa.binary()))
            texts = pa.array([None if text is None else pack(text) for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts, batch.column(2)], ["doc_id", "packed", "key"])

    return keyed.select("doc_id", "text", "key").mapInArrow(compress, "doc_id long, packed binary, key long")


def unpacked(column: pa.Array) -> pa.Array:
    unpack = zstandard.ZstdDecompressor().decompress
    texts = (text.as_buffer() for text in column)
    return pa.array([None if text is None else unpack(text) for text in texts], pa.binary()).cast(pa.string())


def repeated(rows: DataFrame, *key: str) -> DataFrame:
    """Rows whose key occurs at least twice.

    Part of the query that uses it, so that the texts behind the rows cross the
    shuffle once for both. All rows of one key meet in one task, one by one.
    """
    return rows.join(rows.groupBy(*key).count().where("count > 1").select(*key), list(key))


def repeated_spans(keyed: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where windows start whose words also start elsewhere: ``key`` and ``spans`` of (start, size).

    ``keyed`` has ``doc_id``, ``text`` and a 64-bit ``key``; equal keys mean equal texts.
    """

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for words in words_of(batch.column(1)):
                text, start, size, stand_in, content, overlaps = runs_of(words, window)
                yield pa.RecordBatch.from_arrays(
                    [
                        _signed(stand_in), _signed(content), pa.array(keys[words.rows.start + text]),
                        pa.array((start - words.bounds[text]).astype(np.int32)), pa.array(size.astype(np.int32)),
                        pa.array(overlaps),
                    ],
                    ["half", "content", "key", "start", "size", "overlaps"],
                )

    runs = keyed.select("key", "text").mapInArrow(find_runs, "half long, content long, key long, start int, size int, overlaps boolean")
    halves = (
        runs.groupBy("half")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("content").alias("low"),
            F.max("content").alias("high"),
            F.max("overlaps").alias("any_overlap"),
        )
        .where("n > 1 or any_overlap")
        .select("half", F.expr("n > 1 and low = high").alias("alike"))
        .checkpoint()  # written first, so that the join can split a half that very many texts share
    )
    span = F.struct("start", "size")
    candidates = runs.select("half", "key", "start", "size").join(halves, "half").select("key", "start", "size", "alike")
    candidates = candidates.checkpoint()

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, spans = batch.column(0).to_numpy(), batch.column(2)
            for words in words_of(unpacked(batch.column(1))):
                part = spans.slice(words.rows.start, len(words.rows))
                span = part.flatten()
                row = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
                start, size = (span.field(name).to_numpy().astype(np.int64) for name in ("start", "size"))
                nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                at = np.unique(np.repeat(words.bounds[row] + start, size) + nth)
                row = np.searchsorted(words.bounds, at, "right") - 1
                hashes = words.hashes()
                yield pa.RecordBatch.from_arrays(
                    [
                        _signed(span_hashes(hashes, at, at + window)),
                        _signed(span_hashes(mixed(hashes), at, at + window)),
                        pa.array(keys[words.rows.start + row]),
                        pa.array((at - words.bounds[row]).astype(np.int32)),
                    ],
                    ["whole", "again", "key", "start"],
                )

    doubtful = candidates.where(~F.col("alike")).groupBy("key").agg(F.collect_list(span).alias("spans"))
    windows = packed(keyed).join(doubtful.hint("shuffle_hash"), "key").select("key", "packed", "spans")
    single = repeated(windows.mapInArrow(find_windows, "whole long, again long, key long, start int"), "whole", "again")
    return (
        candidates.where("alike")
        .select("key", "start", "size")
        .unionByName(single.select("key", "start", F.lit(1).alias("size")))
        .groupBy("key")
        .agg(F.collect_list(span).alias("spans"))
    )


def remove_repeats(df: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the words that repeated windows cover.

    A word (a run of bytes other than ASCII white space) goes if it lies in a
    window of ``window`` words that also starts anywhere else, in another text
    or the same one; windows are judged on the input. Returns one row per row:
    ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` of the kept words
    joined by one space, and ``kept_text``: the text itself if nothing went,
    else the joined words. A NULL text has no words and stays NULL. Of texts
    that are copies of each other none is spared: remove copies first.
    """
    source = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    spans = repeated_spans(source, window)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                counts, removed, digests, kept = [], [], [], []
                for text, found in zip(unpacked(part.column(1)).to_pylist(), part.column(2), strict=True):
                    words = (text or "").encode().split()
                    counts.append(len(words))
                    if found.is_valid:
                        edge = np.zeros(len(words) + 1, np.int32)
                        start = found.values.field("start").to_numpy()
                        np.add.at(edge, start, 1)
                        np.add.at(edge, start + found.values.field("size").to_numpy() + window - 1, -1)
                        stays = np.cumsum(edge[:-1]) == 0
                        words = [w for w, stay in zip(words, stays.tolist(), strict=True) if stay]
                    joined = b" ".join(words)
                    removed.append(counts[-1] - len(words))
                    digests.append(hashlib.sha256(joined).hexdigest())
                    kept.append(joined.decode() if removed[-1] else text)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                        pa.array(digests, pa.string()), pa.array(kept, pa.string()),
                    ],
                    ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
                )

    return (
        packed(source)
        .join(spans.hint("shuffle_hash"), "key", "left")
        .select("doc_id", "packed", "spans")
        .mapInArrow(clean, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
    )
