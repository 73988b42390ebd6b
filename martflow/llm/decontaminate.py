"""Finding benchmark items, also edited ones, in training texts.

An item that may have ``k`` edits is cut into ``k + 1`` pieces. Edits can't
reach all of them, so wherever a text holds the item, one piece stands there
word for word. Every run of words of a text is looked up among the pieces, and
an exact edit distance between words decides around each piece found: no item
within the limit is missed, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.texts import span_hashes, words_of

#: Items of fewer words are found only word for word; ordinary prose may hold them by chance.
SHORTEST = 8
ITEMS = 20_000
_FILTER_BITS = 20


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between the item and any part of the text, and where that part ends."""
    row = np.zeros(len(text) + 1, np.int64)
    place = np.arange(len(row))
    for n, word in enumerate(item.tolist(), 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (text != np.uint64(word)))
        row = np.minimum.accumulate(np.concatenate(([n], best)) - place) + place
    return int(row.min()), int(row.argmin())


class ItemIndex:
    """The pieces of a bounded number of items, by their number of words."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float) -> None:
        if not 0 <= max_edits < 1:
            raise ValueError(f"max_edits must be at least 0 and under 1, not {max_edits}")
        self.ids, self.tokens, self.limits = [], [], []
        made: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for words in words_of(pa.array([text for _, text in items], pa.string())):
            hashes = words.hashes(lower=True)
            for i, row in enumerate(words.rows):
                own = hashes[words.bounds[i] : words.bounds[i + 1]]
                if not len(own):
                    continue
                limit = int(max_edits * len(own)) if len(own) >= SHORTEST else 0
                size = len(own) // (limit + 1)
                offsets = np.arange(limit + 1) * size
                keys = span_hashes(own, offsets, offsets + size)
                made.setdefault(size, []).append((keys, np.full(limit + 1, len(self.ids)), offsets))
                self.ids.append(items[row][0])
                self.tokens.append(own)
                self.limits.append(limit)
        #: Words of a piece, and sorted keys with the item and the offset each stands for.
        self.pieces: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]] = []
        for size, parts in sorted(made.items()):
            keys, item, offset = map(np.concatenate, zip(*parts, strict=True))
            order = np.argsort(keys)
            self.pieces.append((size, keys[order], item[order], offset[order]))
        #: Which leading bits the keys of each size have; made where the index is used.
        self.leading: list[np.ndarray] = []

    def prepare(self) -> None:
        for _, keys, _, _ in self.pieces[len(self.leading) :]:
            self.leading.append(np.zeros(1 << _FILTER_BITS, bool))
            self.leading[-1][keys >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item, first word, edits and the item's number of words for every item found in a text."""
        self.prepare()
        for words in words_of(column):
            tokens = words.hashes(lower=True)
            guesses = [np.zeros((0, 3), np.int64)]
            left = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(len(tokens))
            for (size, known, item, offset), seen in zip(self.pieces, self.leading, strict=True):
                starts = np.flatnonzero(left >= size)
                keys = span_hashes(tokens, starts, starts + size)
                maybe = np.flatnonzero(seen[keys >> np.uint64(64 - _FILTER_BITS)])
                low, high = (np.searchsorted(known, keys[maybe], side) for side in ("left", "right"))
                hits = np.repeat(low - np.cumsum(high - low) + high - low, high - low) + np.arange((high - low).sum())
                place = np.repeat(starts[maybe], high - low)
                text = np.searchsorted(words.bounds, place, "right") - 1
                guesses.append(np.column_stack([text, item[hits], place - offset[hits]]))
            best: dict[tuple[int, int], tuple[int, int]] = {}
            for row, item, start, last in self.stretches(np.unique(np.vstack(guesses), axis=0)):
                own, limit = self.tokens[item], self.limits[item]
                first = max(words.bounds[row], start - limit)
                part = tokens[first : min(words.bounds[row + 1], last + len(own) + limit)]
                if np.isin(own, part).sum() < len(own) - limit:
                    continue
                edits, end = edit_distance(own, part)
                if edits <= limit:
                    found = edits, int(max(0, first - words.bounds[row] + end - len(own)))
                    best[row, item] = min(found, best.get((row, item), found))
            for (row, item), (edits, start) in best.items():
                yield words.rows.start + row, self.ids[item], start, edits, len(self.tokens[item])

    def stretches(self, guesses: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, first and last start of sorted guesses that would read the same words."""
        if not len(guesses):
            return
        # Without edits the only piece is the whole item, so its first place in a text is enough.
        whole = np.array(self.limits)[guesses[1:, 1]] == 0
        again = whole & (guesses[1:, :2] == guesses[:-1, :2]).all(axis=1)
        guesses = guesses[np.append(True, ~again)]
        reach = np.array([len(own) + 2 * limit for own, limit in zip(self.tokens, self.limits, strict=True)])
        new = np.ones(len(guesses), bool)
        new[1:] = (np.diff(guesses[:, :2], axis=0) != 0).any(axis=1) | (
            np.diff(guesses[:, 2]) > reach[guesses[1:, 1]]
        )
        firsts = np.flatnonzero(new)
        lasts = np.append(firsts[1:], len(guesses)) - 1
        yield from np.column_stack([guesses[firsts], guesses[lasts, 2]]).tolist()


def find_items(
    df: DataFrame,
    benchmark: DataFrame,
    max_edits: float = 0.2,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every benchmark item that a text holds with at most ``max_edits`` edits per item word.

    Returns ``doc_id``, ``item_id``, ``first_word`` (about where it starts),
    ``edits`` and ``item_words``, one row per text and item found. Items under
    eight words are found only word for word; as prose may hold them by chance,
    ``item_words`` lets the caller decide whether they count. The benchmark is
    searched in blocks of about 20,000 items, each in one pass over the texts.
    NULL texts hold nothing, and items without words are in no text.
    """
    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long"), F.col(item_text_col)).where(F.col(item_text_col).isNotNull())
    blocks = max(1, -(-items.count() // ITEMS))
    schema = "doc_id long, item_id long, first_word int, edits int, item_words int"
    found = df.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(blocks)) == block).distinct()
        index = df.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in part.collect()], max_edits))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                hits = [(ids[row], *rest) for row, *rest in index.value.search(batch.column(1))]
                columns = zip(*hits, strict=True) if hits else [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["doc_id", "item_id", "first_word", "edits", "item_words"],
                )

        found = found.unionByName(rows.mapInArrow(search, schema))
    return found
