"""Finding licence phrases and notices by diagonal voting.

All word pairs of all texts are joined with the positions at which the
templates hold them. A pair at word ``p`` of a text and ``t`` of a template
votes for the template starting at word ``p - t``, its diagonal. An unbroken
copy puts all its votes on one diagonal; inserted or lost words move the rest
of a copy to a neighbouring one, so neighbouring diagonals are merged before
a notice is accepted. Licences of one family differ in a word or two, so where
several templates are accepted at one place, only the one that explains most
words counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations, product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Conditions of Creative Commons licences besides attribution, as they are spelt out.
CONDITIONS = {
    "nc": ["noncommercial", "non commercial"],
    "sa": ["sharealike", "share alike"],
    "nd": ["noderivatives", "noderivs", "no derivatives", "no derivs", "no derivative works"],
}


def creative_commons() -> tuple[list[tuple[str, str]], list[tuple[str, str]]]:
    """Phrases and notices of all Creative Commons licences, conditions in any order."""
    # Bare "cc by" is also said of mail and of volumes, so it needs a word that tells.
    plain = ["under | cc by", "cc by license", "cc by licence", *(f"cc by {v}" for v in ("1 0", "2 0", "2 5", "3 0", "4 0"))]
    phrases = [("cc-by", words) for words in plain]
    phrases += [("cc0", "cc0 1 0"), ("cc0", "under cc0"), ("cc0", "creative commons zero")]
    notices = []
    for kinds in ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd")):
        label = "-".join(("cc", "by", *kinds))
        for order in permutations(kinds):
            code = " ".join(("by", *order))
            names = ["creative commons", "creativecommons org licenses", *(["cc"] if kinds else [])]
            phrases += [(label, f"{name} {code}") for name in names]
            for spelt in product(*(CONDITIONS[kind] for kind in order)):
                name = " ".join(("creative commons attribution", *spelt))
                phrases.append((label, name))
                notices.append((label, f"this work is licensed under a {name} 4 0 international license"))
    return phrases, notices


CC_PHRASES, CC_NOTICES = creative_commons()

#: (label, words). Phrases that count at every place, whatever else is found there.
BASE = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: (label, words). A phrase counts only where all its words stand consecutively.
#: Words before a bar must stand there too, but the phrase starts after them.
PHRASES = [
    ("lgpl", "lesser | general public license"),
    ("lgpl", "library | general public license"),
    ("agpl", "affero | general public license"),
    ("bsd", "bsd license"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("mpl", "mozilla public license"),
    ("epl", "eclipse public license"),
    ("isc", "isc license"),
    ("boost", "boost software license"),
    *CC_PHRASES,
]

#: (label, words). A notice counts where most of its word pairs are found close together.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("gpl-2.0", "this work is licensed under the gnu general public license version 2"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    ("lgpl-2.1", "this work is licensed under the gnu lesser general public license version 2 1"),
    ("lgpl-3.0", "this work is licensed under the gnu lesser general public license version 3"),
    ("agpl-3.0", "this work is licensed under the gnu affero general public license version 3"),
    ("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd-notice", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc-notice", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license"),
    *CC_NOTICES,
]


def template_positions(
    spark: SparkSession,
    base: Sequence[tuple[str, str]],
    phrases: Sequence[tuple[str, str]],
    notices: Sequence[tuple[str, str]],
) -> DataFrame:
    """One row per word pair of a template, and one that marks the end of a text."""
    rows = [(0, None, 0, "", None, 0, 0, True, False)]
    for exact, is_base, templates in ((True, True, base), (True, False, phrases), (False, False, notices)):
        for label, text in templates:
            before = len(text.rpartition("|")[0].split())
            words = text.replace("|", " ").split()
            if len(words) < 2:
                raise ValueError(f"template {text!r} needs at least two words")
            pairs = list(zip(words, words[1:], strict=False))
            template = rows[-1][0] + 1
            rows += [(template, label, i - before, *pair, len(pairs), before, exact, is_base) for i, pair in enumerate(pairs)]
    table = spark.createDataFrame(
        rows,
        "template int, label string, at int, first string, second string, pairs int, before int, exact boolean, base boolean",
    )
    return table.withColumn("key", F.xxhash64("first", "second"))


def scan_licenses(
    df: DataFrame,
    base: Sequence[tuple[str, str]] = BASE,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_share: float = 0.75,
    drift: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence phrases and notices of every text.

    ``min_share`` is the share of a notice's word pairs that must be found on
    diagonals at most ``drift`` words apart. Returns one row per distinct
    (id, text) of ``df``: ``n_words``; ``n_base``, ``first_word``,
    ``last_word`` and ``base_labels`` of all places of the ``base`` phrases;
    ``labels`` of these, of ``phrases`` and of ``notices``; ``score``, the best
    share found (1 for a phrase). A NULL text is read as empty and has no labels.
    """
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER)
    words = F.array_remove(F.split(text, BREAKS), "")
    # After the last word comes an empty one, so the place of the pair that
    # starts there is the number of words.
    ended = df.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("text_key"),
        F.array_append(words, F.lit("")).alias("first"),
    )
    pairs = ended.select(
        "doc_id", "text_key",
        F.posexplode(F.arrays_zip("first", F.slice("first", 2, F.size("first")).alias("second"))).alias("pos", "pair"),
    ).select("doc_id", "text_key", "pos", F.xxhash64("pair.first", "pair.second").alias("key"), "pair")
    doc = ["doc_id", "text_key"]
    found = pairs.join(F.broadcast(template_positions(df.sparkSession, base, phrases, notices)), "key").where(
        F.col("pair.first").eqNullSafe(F.col("first")) & F.col("pair.second").eqNullSafe(F.col("second"))
    )
    kind = ["template", "label", "exact", "base", "pairs", "before"]
    diagonals = found.groupBy(*doc, *kind, (F.col("pos") - F.col("at")).alias("start")).agg(
        F.collect_set("at").alias("hits")
    )
    one = Window.partitionBy(*doc, *kind).orderBy("start")
    groups = diagonals.withColumn(
        "apart", F.coalesce((F.col("start") - F.lag("start").over(one) > drift) | F.col("exact"), F.lit(True))
    ).withColumn("run", F.sum(F.col("apart").cast("int")).over(one.rowsBetween(Window.unboundedPreceding, 0)))
    spans = groups.groupBy(*doc, *kind, "run").agg(
        F.min("start").cast("long").alias("start"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("votes"),
    )
    share = F.col("votes") / F.col("pairs")
    ends_text = F.col("label").isNull()
    accepted = spans.where(ends_text | F.when(F.col("exact"), share == 1).otherwise(share >= min_share))
    # Phrases compete from the same word on, notices if they start at most `drift` words apart; base phrases don't.
    near = Window.partitionBy(*doc, "exact", "base").orderBy("start")
    gap = F.col("start") - F.lag("start").over(near)
    places = accepted.withColumn("gap", F.coalesce(gap > F.when(F.col("exact"), 0).otherwise(drift), F.lit(True))).withColumn(
        "place", F.sum(F.col("gap").cast("int")).over(near.rangeBetween(Window.unboundedPreceding, 0))
    )
    best = places.groupBy(*doc, "exact", "base", "place").agg(
        F.max(F.struct(F.col("votes") - F.col("before"), "votes", -F.col("pairs"), "label", "start", "pairs")).alias("best")
    ).select(*doc, "base", "best.label", "best.start", "best.votes", "best.pairs")
    labels = lambda test: F.array_join(
        F.sort_array(F.collect_set(F.when(test, F.col("label")))), ","
    )
    return (
        best.groupBy(*doc)
        .agg(
            F.max(F.when(ends_text, F.col("start"))).alias("n_words"),
            F.count_if(F.col("base")).alias("n_base"),
            F.min(F.when(F.col("base"), F.col("start"))).alias("first_word"),
            F.max(F.when(F.col("base"), F.col("start"))).alias("last_word"),
            labels(F.col("base")).alias("base_labels"),
            labels(~ends_text).alias("labels"),
            F.coalesce(F.max(F.when(~ends_text, share)), F.lit(0.0)).alias("score"),
        )
        .drop("text_key")
    )
