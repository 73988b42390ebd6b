"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers name the part of the text that each token covers. Those spans
are exact as long as characters are single bytes. Where one character is spread
over several tokens, the bytes that the tokens stand for place the cuts.

Neither tokenizer joins a word with the white space after it, so a text is
aligned word by word, and words seen before are looked up.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martflow.llm.tokens import byte_ranks
from martflow.session import new_work_dir

#: The places before a space that follows other text, and white space that makes some of them no place to cut.
WORD_ENDS = re.compile(r"(?<=\S)(?= )")
UNEVEN = re.compile(r"\s |\0")
#: Characters of aligned words that a task keeps, and characters of a text that it aligns at once.
KEPT, SLICE = 5_000_000, 1 << 20

ALIGNED = (
    "uid long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, times array<long>"
)


class Aligner(dict):
    """Alignments of words that begin with a space: token counts, groups and linked pairs.

    A word whose tokens do not spell it has no alignment (None).
    """

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        super().__init__()
        self.kept = 0
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.first_sizes = np.zeros(self.first.get_vocab_size(), np.int64)
        for token, i in byte_ranks(byte_level).items():
            self.first_sizes[i] = len(token)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.second_bytes = [
            bytes([int(piece[1:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        ]

    def token_ends(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers for a text that begins with a space, and where each token ends in bytes.

        The spans that the tokenizers report are exact while characters are
        single bytes. Elsewhere several tokens may share a character, whose span
        all or only one of them has, so there the tokens' own bytes count.
        """
        found = self.first.encode(text, add_special_tokens=False)
        # This tokenizer puts a space before the text by itself; its spans do not count it.
        pieces = self.second.encode(text[1:], return_type="proto").pieces
        a, b = np.array(found.ids), np.array([piece.id for piece in pieces])
        spelt = [self.second_bytes[i] for i in b.tolist()]
        if b"".join(spelt) != text.encode():
            return None
        if text.isascii():
            a_ends = np.array([end for _, end in found.offsets])
            b_ends = np.array([piece.end for piece in pieces]) + 1
        else:
            a_ends = np.cumsum(self.first_sizes[a])
            b_ends = np.cumsum([len(token) for token in spelt])
        return a, a_ends, b, b_ends

    def learn(self, words: list[str]) -> None:
        """Align words that are not known yet, all at once."""
        found = self.token_ends("".join(words))
        if found is None:
            for word in words if len(words) > 1 else ():
                self.learn([word])
            if len(words) == 1:
                self[words[0]] = None
            return
        a, a_ends, b, b_ends = found
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_cuts, b_cuts = np.searchsorted(a_ends, cuts) + 1, np.searchsorted(b_ends, cuts) + 1
        links = a[a_cuts - 1] << 32 | b[b_cuts - 1]
        a_text, b_text, groups, i, j = [*map(str, a.tolist())], [*map(str, b.tolist())], [], 0, 0
        for m, n in zip(a_cuts.tolist(), b_cuts.tolist(), strict=True):
            groups.append(f"{','.join(a_text[i:m])}|{','.join(b_text[j:n])}")
            i, j = m, n
        ends = np.searchsorted(cuts, np.cumsum([len(word.encode()) for word in words])) + 1
        n_a, n_b = (np.diff(at[ends - 1], prepend=0).tolist() for at in (a_cuts, b_cuts))
        start = 0
        for word, end, *sizes in zip(words, ends.tolist(), n_a, n_b, strict=True):
            self[word] = (*sizes, ";".join(groups[start:end]), links[start:end].tobytes())
            start = end

    def align(self, words: list[str]) -> list[tuple[int, int, str, bytes] | None]:
        """The alignments of a text's consecutive words."""
        if self.kept > KEPT:
            self.clear()
            self.kept = 0
        if new := [word for word in set(words) if word not in self]:
            # Only a text's last word can end in white space, which would run into the next one.
            self.learn(sorted(new, key=lambda word: word[-1].isspace()))
            self.kept += sum(map(len, new))
        return [self[word] for word in words]


def slices(text: str, size: int = SLICE) -> Iterator[list[str]]:
    """The words of a text, each with the space before it, about ``size`` characters at a time."""
    start = 0
    while start < len(text):
        cut = WORD_ENDS.search(text, start + size)
        part = text[start : cut.start() if cut else len(text)]
        start += len(part)
        yield WORD_ENDS.split(part) if UNEVEN.search(part) else f" {part[1:].replace(" ", "\0 ")}".split("\0")


def aligned_text(aligner: Aligner, text: str | None) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
    """Counts, digest of the groups, and the distinct linked pairs of a text with their numbers."""
    none = np.zeros(0, np.int64)
    n_a = n_b = 0
    digest, pairs = hashlib.sha256(), []
    for words in slices(f" {text}" if text else ""):
        found = aligner.align(words)
        if None in found:
            return 0, 0, 0, 0, "", none, none
        a, b, groups, links = zip(*found, strict=True)
        digest.update((";" * bool(n_a) + ";".join(groups)).encode())
        n_a, n_b = n_a + sum(a), n_b + sum(b)
        pairs.append(np.frombuffer(b"".join(links), np.int64))
    if not pairs:
        return 0, 0, 0, 0, "", none, none
    links = np.concatenate(pairs)
    return n_a, n_b, len(links), len(links), digest.hexdigest(), *np.unique(links, return_counts=True)


def align_tokens(
    df: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Compare how two tokenizers cut every text, and which of their tokens belong together.

    ``byte_level`` and ``pieces`` are the paths of a byte-level BPE file and of a
    SentencePiece model; call their tokens A and B. Both read a text with a space
    before it. Returns one row per row of ``df``: ``n_a`` and ``n_b`` tokens;
    ``n_groups``, the smallest groups of tokens that cover the same bytes, and
    their digest ``groups_sha256``; ``n_links``, pairs of an A and a B token that
    end together; ``n_best``, links to the A token that the corpus links most
    often with that B token; ``count_sum``, over links, how often the corpus has
    the pair. NULL and empty texts, and texts that a tokenizer does not give back
    unchanged, have no tokens: zeros and an empty digest.
    """
    spark = df.sparkSession
    with open(byte_level, encoding="utf-8") as first, open(pieces, "rb") as second:
        files = spark.sparkContext.broadcast((first.read(), second.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        for batch in batches:
            rows = [aligned_text(aligner, text.as_py()) for text in batch.column(2)]
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [*[pa.int64()] * 4, pa.string(), *[pa.list_(pa.int64())] * 2]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            names = ["uid", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], names)

    rows = df.select(
        F.monotonically_increasing_id().alias("uid"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
    )
    # Written once, as the texts' own rows and the corpus counts both come from it.
    path = new_work_dir(spark, "aligned")
    rows.mapInArrow(align, ALIGNED).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)

    linked = aligned.select("uid", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "uid", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )
    totals = linked.groupBy("pair").agg(F.sum("times").alias("total"))
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    totals = totals.withColumn("best", F.col("total") == F.max("total").over(same_b))
    # Of two tokens that end together, one's bytes end the other's. So there are at most
    # as many pairs as the tokens of both vocabularies have bytes, whatever the corpus.
    scores = linked.join(F.broadcast(totals), "pair").groupBy("uid").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("total")).alias("count_sum"),
    )
    none = F.lit(0).cast("long")
    return aligned.join(scores, "uid", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"),
        "groups_sha256",
    )
