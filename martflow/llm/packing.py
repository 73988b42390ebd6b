"""Packing token sequences into as few training sequences as possible.

Documents are encoded and, if longer than a sequence, cut. Where the pieces go
is searched by a grouping genetic algorithm: a crossover takes whole
well-filled sequences from one parent, drops the other parent's sequences that
hold the same pieces, and puts displaced pieces where they fit best. Blocks of
pieces are solved independently, each on several islands that exchange their
best solution; sequences left with room are then packed again across blocks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.tokens import Encoder, byte_ranks

CAPACITY = 2048
BLOCK = 4000
PIECE = "uid long, doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(df: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """One row per piece; every text's ids end with ``end_id``, only longer texts are cut."""
    with open(tokenizer, encoding="utf-8") as file:
        ranks = df.sparkSession.sparkContext.broadcast(byte_ranks(file.read()))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.ids(text.as_py() or "") + end
                first = len(ids) // 4 % capacity or capacity
                cuts = [0, *range(4 * first, len(ids) + 1, 4 * capacity)]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((doc, n, a // 4, (b - a) // 4, zlib.crc32(ids[a:b])))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = rows.mapInArrow(encode, PIECE.removeprefix("uid long, "))
    return pieces.select(F.monotonically_increasing_id().alias("uid"), "*").checkpoint()


def best_fit(sizes: np.ndarray, items: np.ndarray, bins: np.ndarray, free: dict[int, int], capacity: int) -> None:
    """Put ``items``, in their order, into the fullest bin with room, or into a new one."""
    room = sorted((left, b) for b, left in free.items() if left)
    new = max(free, default=-1) + 1
    for item in items.tolist():
        size = int(sizes[item])
        at = bisect_left(room, (size, -1))
        left, b = room.pop(at) if at < len(room) else (capacity, new)
        new += b == new
        bins[item], free[b] = b, left - size
        if left > size:
            insort(room, (left - size, b))


def fitness(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> float:
    """Higher for fewer and, among as many, for more unevenly filled bins."""
    loads = np.bincount(bins, sizes)
    return float(np.mean((loads[loads > 0] / capacity) ** 2))


def crossed(sizes: np.ndarray, into: np.ndarray, donor: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """``into`` with some of the donor's fullest bins, whole."""
    loads = np.bincount(donor, sizes)
    full = np.flatnonzero(loads >= np.quantile(loads[loads > 0], 0.5))
    taken = np.isin(donor, rng.choice(full, max(1, len(full) // 2), replace=False))
    child = into.copy()
    displaced = np.isin(into, np.unique(into[taken])) & ~taken
    stay = ~taken & ~displaced
    child[taken] = donor[taken] + into.max() + 1
    _, child[taken | stay] = np.unique(child[taken | stay], return_inverse=True)
    loads = np.bincount(child[taken | stay], sizes[taken | stay]).astype(int)
    items = np.flatnonzero(displaced)
    best_fit(sizes, items[np.argsort(-sizes[items], kind="stable")], child, dict(enumerate((capacity - loads).tolist())), capacity)
    return child


def evolve(
    sizes: np.ndarray, known: list[np.ndarray], capacity: int, seed: int, population: int = 6, children: int = 24
) -> np.ndarray:
    """The best grouping found from known ones or, without any, from best-fit starts."""
    rng = np.random.default_rng(seed)
    fewest = -(-int(sizes.sum()) // capacity)
    people = [(fitness(sizes, bins, capacity), bins) for bins in known]
    down = np.argsort(-sizes, kind="stable")
    for n in range(population + children):
        best = max(people, key=lambda p: p[0], default=None)
        if best and len(np.unique(best[1])) <= fewest:
            break
        if len(people) < population:
            bins = np.zeros(len(sizes), np.int64)
            # The first start is plain best fit by falling size, the others blur the order.
            blur = 1 if not n and not known else rng.uniform(0.7, 1.3, len(sizes))
            best_fit(sizes, down if not n and not known else np.argsort(-sizes * blur), bins, {}, capacity)
        else:
            a, b = rng.choice(len(people), 2, replace=False)
            bins = crossed(sizes, people[a][1], people[b][1], capacity, rng)
        people.append((fitness(sizes, bins, capacity), bins))
        people = sorted(people, key=lambda p: -p[0])[:population]
    return max(people, key=lambda p: p[0])[1]


def solve(pieces: DataFrame, capacity: int, block: int, islands: int, epochs: int) -> DataFrame:
    """Group the pieces (uid, length) of every block: uid, length, block, bin, offset, load."""
    blocks = max(1, -(-pieces.count() // block))
    state = pieces.select(
        F.pmod(F.xxhash64("uid"), F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
        F.lit(-1).alias("source"), "uid", "length", F.lit(-1).cast("long").alias("bin"),
    )

    def advance(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["source", "uid"], kind="stable")
        solutions = [part for _, part in rows.groupby("source")]
        sizes = solutions[0]["length"].to_numpy()
        known = [part["bin"].to_numpy() for part in solutions if part["bin"].iloc[0] >= 0]
        island = int(rows["island"].iloc[0])
        return solutions[0].assign(bin=evolve(sizes, known, capacity, island + 97 * len(known)), source=island)

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [part for _, part in rows.groupby("island")]
        best = min(parts, key=lambda part: (part["bin"].nunique(), part["island"].iloc[0])).sort_values(["bin", "uid"])
        lengths = best.groupby("bin")["length"]
        best["offset"] = lengths.cumsum() - best["length"]
        best["load"] = lengths.transform("sum")
        return best[["uid", "length", "block", "bin", "offset", "load"]]

    columns = "block long, island int, source int, uid long, length long, bin long"
    for epoch in range(epochs):
        if epoch:
            migrants = state.withColumn("island", (F.col("island") + 1) % islands)
            state = state.unionByName(migrants)
        state = state.groupBy("block", "island").applyInPandas(advance, columns).checkpoint()
    return state.groupBy("block").applyInPandas(
        settle, "uid long, length long, block long, bin long, offset long, load long"
    )


def pack(
    df: DataFrame,
    tokenizer: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
    block: int = BLOCK,
    islands: int = 2,
    epochs: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every text's tokens in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file. Returns one row per
    piece: ``doc_id``, ``piece`` (from 0), ``start`` and ``length`` in the
    document's ids, ``ids_crc32``, ``sequence_id`` and ``offset`` in the
    sequence. A NULL or empty text is the end id alone.
    """
    pieces = token_pieces(df, tokenizer, capacity, end_id, id_col, text_col)
    full = pieces.where(F.col("length") == capacity).select(
        "uid", (-F.col("uid") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    number = lambda level: (F.col("block") * 2 + level) * 2 * block + F.col("bin")
    placed = lambda rows, level: rows.select("uid", number(level).alias("sequence_id"), "offset")
    first = solve(pieces.where(F.col("length") < capacity).select("uid", "length"), capacity, block, islands, epochs)
    first = first.checkpoint()
    roomy = F.col("load") < 0.98 * capacity
    second = solve(first.where(roomy).select("uid", "length"), capacity, block, islands, epochs)
    places = full.unionByName(placed(first.where(~roomy), 0)).unionByName(placed(second, 1))
    return pieces.join(places, "uid").drop("uid")
