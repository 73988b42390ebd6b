"""Rule-based text quality: a threshold table compiled into one projection.

Every measure is a Spark expression over the text, so a table is judged in a
single scan without a shuffle or a user function. ``THRESHOLDS`` states, per
measure, the range a text of ordinary prose stays in; callers may pass their
own table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Frequent function words of the languages the rules are meant for.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "are",
    "der", "die", "das", "und", "ist", "den", "von", "zu", "mit", "ein", "nicht",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "que", "est",
    "el", "los", "las", "y", "en", "que", "del", "por", "con", "se",
]

#: Measure -> (lowest, highest) value of a text that is kept.
THRESHOLDS: dict[str, tuple[float | None, float | None]] = {
    "n_words": (20, None),
    "mean_word_chars": (2, 20),
    "symbols_per_word": (None, 0.5),
    "stop_word_ratio": (0.01, None),
    "duplicate_line_ratio": (None, 0.5),
}


def bind(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_window_words(words: Column, size: int = WINDOW) -> Column:
    """How many words lie in windows of ``size`` words that the text holds twice or more.

    Window hashes are compared as a set first; only texts with a repeated
    window sort them and add up what the repeated windows cover.
    """

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(rows: Column) -> Column:
            same = lambda row, k: F.get(rows, k)["h"] == row["h"]
            twice = F.filter(
                rows,
                lambda row, k: F.coalesce(same(row, k - 1), F.lit(False))
                | F.coalesce(same(row, k + 1), F.lit(False)),
            )
            return F.sort_array(F.transform(twice, lambda row: row["i"]))

        empty = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        add = lambda acc, i: F.struct(
            (i + size).alias("end"), (acc["n"] + i + size - F.greatest(acc["end"], i)).alias("n")
        )
        return F.aggregate(bind(ordered, starts), empty, add, lambda acc: acc["n"])

    def joined(hashes: Column, step: int) -> Column:
        """Hashes of spans and of those ``step`` words on, joined to hashes of both."""

        def pairs(hs: Column) -> Column:
            shorter = F.greatest(F.size(hs) - step, F.lit(0))
            both = F.slice(hs, 1, shorter), F.slice(hs, step + 1, shorter)
            return F.zip_with(*both, lambda a, b: F.xxhash64(a, b))

        return bind(hashes, pairs)

    def count(hashes: Column) -> Column:
        repeated = lambda hs: F.when(F.size(F.array_distinct(hs)) < F.size(hs), covered(hs)).otherwise(0)
        step = 1
        while 2 * step <= size:
            hashes, step = joined(hashes, step), 2 * step
        if step < size:
            hashes = joined(hashes, size - step)
        return bind(hashes, repeated)

    return count(F.transform(words, lambda word: F.xxhash64(word))).cast("long")


def measures(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts the rules are built from, one row per row of ``df``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, SPACES), "")
    counts = lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        F.size(F.filter(ws, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        repeated_window_words(ws).alias("n_repeat_words"),
    )
    line_counts = lambda ls: F.struct(
        F.size(ls).cast("long").alias("n_lines"),
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
    )
    return df.select(
        F.col(id_col).alias("doc_id"),
        bind(words, counts).alias("w"),
        bind(lines, line_counts).alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    ).select("doc_id", "w.*", "l.*", "n_symbols")


def within(value: Column, bounds: tuple[float | None, float | None]) -> Column:
    low, high = bounds
    test = F.lit(True)
    if low is not None:
        test = test & (value >= low)
    if high is not None:
        test = test & (value <= high)
    return test


def apply_rules(
    df: DataFrame,
    thresholds: Mapping[str, tuple[float | None, float | None]] = THRESHOLDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Judge every text by the threshold table.

    Returns one row per input row: the counts, ``base_failed`` (under 20
    words, or over 30 % of the words in repeated 8-word windows), ``kept``
    and ``failed_rules``, the names of the measures out of range. A NULL or
    empty text has no words and is not kept. Ratios of a text without words
    or lines count as 0.
    """
    per = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    ratios = {
        "n_words": F.col("n_words"),
        "mean_word_chars": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "stop_word_ratio": per("n_stop_words", "n_words"),
        "duplicate_line_ratio": per("n_dup_lines", "n_lines"),
    }
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    failed = F.array_compact(
        F.array(*[F.when(~within(ratios[name], bounds), F.lit(name)) for name, bounds in thresholds.items()])
    )
    return (
        measures(df, id_col, text_col)
        .withColumns({"base_failed": base_failed, "failed_rules": failed})
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
            "n_lines", "n_stop_words", "failed_rules",
        )
    )
