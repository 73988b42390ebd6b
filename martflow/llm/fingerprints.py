"""Winnowing: few hashes of a text that show what it shares with another.

All runs of ``gram`` characters are hashed with a rolling hash. Of every
``window`` consecutive hashes the smallest is kept, the rightmost of equal ones,
together with its place. So two texts that share ``window + gram - 1``
characters in a row always share a kept hash, and the places tell where.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from martflow.llm.texts import mixed, span_hashes

GRAM, WINDOW = 20, 30
#: One kept hash in a fingerprint: its low 32 bits, and its distance from the one before.
KEPT = np.dtype([("hash", ">u4"), ("gap", "u1")])
#: So many texts' fingerprints are remembered, for texts that nearby rows or several columns hold.
RECENT = 64


@cache
def plain_characters() -> np.ndarray:
    """For every character a number that its upper and lower case, or all white space, share."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint64)
    for code in range(0x20000):
        character = chr(code)
        lower = character.lower()
        table[code] = 32 if character.isspace() else ord(lower) if len(lower) == 1 else code
    return mixed(table + np.uint64(1))


def last_smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Where the smallest of every ``size`` consecutive values is, the last of equal ones."""
    at, done = np.arange(len(values)), 1
    while done < size:
        # Two neighbouring or overlapping runs make one of up to twice the length.
        step = min(done, size - done)
        first = values[:-step] < values[step:]
        values, at = np.minimum(values[:-step], values[step:]), np.where(first, at[:-step], at[step:])
        done += step
    return at


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes of a text and their places, ascending. A shorter text than ``gram`` has one hash."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(codes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    gram = min(gram, len(codes))
    starts = np.arange(len(codes) - gram + 1)
    hashes = span_hashes(plain_characters()[codes], starts, starts + gram)
    # From window to window the place never moves back.
    kept = last_smallest(hashes, min(window, len(hashes)))
    kept = kept[np.diff(kept, prepend=-1) > 0]
    return hashes[kept], kept


def written(hashes: np.ndarray, places: np.ndarray) -> str:
    """A fingerprint as text: for each kept hash its low 32 bits, then the gap since the last one."""
    rows = np.zeros(len(hashes), KEPT)
    rows["hash"] = hashes.astype(np.uint32)
    rows["gap"] = np.diff(places, prepend=0)
    return rows.tobytes().hex()


def fingerprinter(gram: int = GRAM, window: int = WINDOW) -> Callable[[str], str]:
    """Gives a text's fingerprint, and works it out once if the text comes again soon."""
    return lru_cache(RECENT)(lambda text: written(*winnow(text, gram, window)))


def shared(one: str, other: str) -> float:
    """The share of two fingerprints' distinct hashes that both have, from 0 to 1."""
    if one == other:
        return 1.0
    rows = [np.frombuffer(bytes.fromhex(text), KEPT) for text in (one, other)]
    one_set, other_set = (set(row["hash"].tolist()) for row in rows)
    return 2 * len(one_set & other_set) / (len(one_set) + len(other_set))


def fingerprint_texts(
    df: DataFrame,
    columns: dict[str, str],
    likeness: dict[str, tuple[str, str]] | None = None,
    gram: int = GRAM,
    window: int = WINDOW,
) -> DataFrame:
    """Replace text columns by fingerprints: ``columns`` maps a fingerprint's name to its text's.

    Upper and lower case count as equal, and so does all white space. A
    fingerprint has ten hex digits for each kept hash: eight of the hash, two of
    its distance from the one before (from the text's start for the first).
    NULL and empty texts have an empty fingerprint. ``likeness`` names columns
    to add, each for two fingerprints: from 0, with no kept hash in common, to 1
    for equal texts. Rows and other columns stay.
    """
    if not 0 < window < 256:
        raise ValueError("a window has 1 to 255 hashes")
    near = likeness or {}
    texts = {text: df.schema.names.index(text) for text in columns.values()}
    others = [i for i, name in enumerate(df.schema.names) if name not in texts]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprint = fingerprinter(gram, window)
        for batch in batches:
            rows = zip(*(batch.column(texts[text]) for text in columns.values()), strict=True)
            found = [[fingerprint(value.as_py() or "") for value in row] for row in rows]
            prints = dict(zip(columns, zip(*found, strict=True) if found else [()] * len(columns), strict=True))
            alike = [pa.array(map(shared, prints[one], prints[other]), pa.float64()) for one, other in near.values()]
            found = [pa.array(values, pa.string()) for values in prints.values()]
            names = [*(batch.schema.names[i] for i in others), *prints, *near]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in others), *found, *alike], names)

    schema = T.StructType([df.schema.fields[i] for i in others])
    for name in columns:
        schema = schema.add(name, T.StringType())
    for name in near:
        schema = schema.add(name, T.DoubleType())
    return df.mapInArrow(find, schema)
