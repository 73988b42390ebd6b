"""Manifests, token alignment and fingerprints against brute force, odd rows included.

All texts here are made up for the tests.
"""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martflow.llm import fingerprints, merkle, token_alignment
from martflow.llm.tokens import byte_ranks


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def grown(nodes, fanout):
    """The root of a tree, and the siblings of every leaf as (left, right) on each level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places, strict=True):
            first = at - at % fanout
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + fanout])))
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
        places = [at // fanout for at in places]
    return nodes[0], paths


@pytest.mark.parametrize("depth", [1, 2, 7])
def test_manifest_equals_a_tree_built_by_hand(spark, depth):
    rnd = random.Random(3)
    sources = [None, "", "a", "B", "é", *["hot"] * 5]
    rows = [(i, rnd.choice(sources), rnd.choice([None, "en"]), i % 7, rnd.choice(["", None, "a\nb", "ü x"]), 5) for i in range(150)]
    rows += [(None, "a", None, None, None, 1), (None, "a", None, None, None, 1), (7, "one row", "de", 1, "x", 2), rows[3]]
    schema = "doc_id long, source string, lang string, n_chars long, text string, size int"
    docs = spark.createDataFrame(rows, schema).repartition(4)
    part = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda row: sha("".join(map(part, row[:5])))
    groups = collections.defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(row), row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: grown([leaf for _, _, leaf, _ in sorted(groups[name], key=lambda r: r[:3])], 3) for name in names}
    root, tops = grown([trees[name][0] for name in names], 3)
    expected = collections.Counter()
    for name, top in zip(names, tops, strict=True):
        for (*_, leaf_, row), path in zip(sorted(groups[name], key=lambda r: r[:3]), trees[name][1], strict=True):
            whole = path + top
            expected[row[0], leaf_, trees[name][0], root, tuple(whole), sha("".join(a + b for a, b in whole)), root, 5 if row[5] == 5 else row[5]] += 1

    manifest = merkle.build_manifest(docs, carry=["size"], depth=depth)
    found = manifest.withColumns(
        {"proof": merkle.proof_digest(F.col("path")), "again": merkle.folded(F.col("leaf"), F.col("path"))}
    ).collect()
    found = collections.Counter(
        (r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path)), r.proof, r.again, r.size) for r in found
    )
    assert found == expected


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    docs = spark.createDataFrame([(i, "s", "en", 3, f"t{i}") for i in range(10)], "doc_id long, source string, lang string, n_chars long, text string")
    changed = docs.withColumn("now", merkle.leaf_digest(*(F.lit("x") if c == "text" else F.col(c) for c in merkle.PARTS)))
    manifest = merkle.build_manifest(changed, carry=["now"])
    assert manifest.where(merkle.folded(F.col("now"), F.col("path")) == F.col("root")).count() == 0


def test_manifest_of_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert merkle.build_manifest(docs).count() == 0


ODD_TEXTS = [
    None, "", " ", "  ", "a", "plain words, and plain words.\nNext  line\t\ttab", "日本語 のテキスト 😀😀 x", "é è́ ﬁ\xa0 z",
    "<|endoftext|> <s> </s> <unk> <0x41>", "\x00 nul \x1c sep\x85 next", "holds ▁ itself", " ▁", "word" * 400, "   lead and trail   ",
    "it's they'll I'm 12345 67,8", "\r\n\r\n a \n\n b", "​  　 wide", "plain words again and again",
]


@pytest.fixture(scope="module")
def tokenizer_files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def aligned_by_hand(texts, byte_level, pieces):
    """Whole texts encoded at once, tokens placed by the bytes they stand for."""
    first = Tokenizer.from_file(byte_level)
    first.encode_special_tokens = True
    with open(byte_level, encoding="utf-8") as file:
        spelt = {i: token for token, i in byte_ranks(file.read()).items()}
    second = sentencepiece.SentencePieceProcessor(model_file=pieces)

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    rows = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes, b_bytes = [spelt[i] for i in a], [piece_bytes(i) for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            rows.append(([], [], [], []))
            continue
        a_ends, b_ends = (np.cumsum([len(t) for t in tokens]).tolist() for tokens in (a_bytes, b_bytes))
        links = [(i, j) for i, x in zip(a, a_ends, strict=True) for j, y in zip(b, b_ends, strict=True) if x == y] if len(a) < 3000 else []
        groups, cuts = [], [0, *sorted(set(a_ends) & set(b_ends))]
        for lo, hi in zip(cuts, cuts[1:], strict=False):
            inside = lambda ids, ends, lo=lo, hi=hi: ",".join(str(i) for i, end in zip(ids, ends, strict=True) if lo < end <= hi)
            groups.append(f"{inside(a, a_ends)}|{inside(b, b_ends)}")
        rows.append((a, b, groups, links))
    totals = collections.Counter(link for *_, links in rows for link in links)
    best = {}
    for (_, b), n in totals.items():
        best[b] = max(n, best.get(b, 0))
    return [
        (len(a), len(b), len(groups), len(links), sum(totals[x] == best[x[1]] for x in links), sum(totals[x] for x in links),
         sha(";".join(groups)) if a else "")
        for a, b, groups, links in rows
    ]


def test_tokens_are_aligned_as_by_hand(spark, tokenizer_files):
    rnd = random.Random(8)
    texts = ODD_TEXTS + ["".join(rnd.choices("ab é日\n .,'s1😀\t", k=rnd.randint(1, 80))) for _ in range(150)]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(None, "a b", 1), (4, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair int").repartition(3)
    expected = collections.Counter(
        (row[0], *counts) for row, counts in zip(rows, aligned_by_hand([r[1] for r in rows], *tokenizer_files), strict=True)
    )
    found = token_alignment.align_tokens(docs, *tokenizer_files).collect()
    assert collections.Counter(
        (r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found
    ) == expected
    assert token_alignment.align_tokens(docs.limit(0), *tokenizer_files).count() == 0


def test_long_texts_are_aligned_in_slices(tokenizer_files):
    with open(tokenizer_files[0], encoding="utf-8") as first, open(tokenizer_files[1], "rb") as second:
        aligner = token_alignment.Aligner(first.read(), second.read())
    text = " some  words\n and 日本 more\0 " * 50
    words = lambda size: [word for part in token_alignment.slices(text, size) for word in part]
    assert words(7) == words(1 << 20)
    assert "".join(words(7)) == text
    assert len(aligner.align(words(7))) == len(words(7))


def test_winnowing_keeps_the_rightmost_smallest_hash_of_every_window():
    rnd = random.Random(1)
    for size in (1, 5, 6, 30, 400):
        text = "".join(rnd.choices("ab", k=size))
        every, places = fingerprints.winnow(text, gram=4, window=1)
        assert places.tolist() == list(range(max(1, size - 3)))
        window = min(6, len(every))
        kept = set()
        for start in range(len(every) - window + 1):
            part = every[start : start + window].tolist()
            kept.add(start + max(i for i, value in enumerate(part) if value == min(part)))
        hashes, places = fingerprints.winnow(text, gram=4, window=6)
        assert places.tolist() == sorted(kept)
        assert hashes.tolist() == [every[i] for i in sorted(kept)]


def test_a_text_that_comes_again_soon_is_fingerprinted_once(monkeypatch):
    seen, winnow = [], fingerprints.winnow
    monkeypatch.setattr(fingerprints, "winnow", lambda text, *sizes: seen.append(text) or winnow(text, *sizes))
    find = fingerprints.fingerprinter()
    texts = [f"text {i} of a row, which the row before has as its next one" for i in range(500)]
    rows = [(find(one), find(after)) for one, after in zip(texts, texts[1:], strict=False)]
    assert seen == texts
    assert rows == [tuple(fingerprints.written(*winnow(t)) for t in pair) for pair in zip(texts, texts[1:], strict=False)]


def test_texts_that_share_enough_characters_share_a_hash():
    rnd = random.Random(2)
    prose = lambda n: "".join(rnd.choices("abcdefgh ", k=n))
    for _ in range(200):
        common = prose(fingerprints.GRAM + fingerprints.WINDOW - 1)
        one, other = prose(rnd.randint(0, 300)) + common + prose(50), prose(rnd.randint(0, 300)) + common.upper()
        hashes = [set(fingerprints.winnow(text)[0].tolist()) for text in (one, other)]
        assert hashes[0] & hashes[1]


def test_fingerprints_of_odd_texts(spark):
    long = "A long text of many words. " * 2000
    rows = [(1, None, 3), (2, "", 3), (3, "x", 3), (4, "Ab  c", 3), (5, "aB\n\tC", 3), (6, long, 3), (6, long, 3), (7, "😀é" * 30, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash int")
    found = fingerprints.fingerprint_texts(docs, {"fingerprint": "text"})
    prints = [row.fingerprint for row in found.orderBy("doc_id").collect()]
    assert prints[:2] == ["", ""] and len(prints[2]) == 10
    assert prints[3] == prints[4] and prints[5] == prints[6]
    assert found.columns == ["doc_id", "hash", "fingerprint"]
    hashes, places = fingerprints.winnow(long)
    gaps = [int(prints[5][i + 8 : i + 10], 16) for i in range(0, len(prints[5]), 10)]
    assert np.cumsum(gaps).tolist() == places.tolist()
    assert fingerprints.fingerprint_texts(docs.limit(0), {"fingerprint": "text"}).count() == 0


def test_likeness_runs_from_nothing_shared_to_equal_texts(spark):
    texts = [None, "", "x", "one text of some length, to be compared with another", "quite different words that share nothing at all"]
    pairs = [(one, other, 1) for one in texts for other in texts]
    found = fingerprints.fingerprint_texts(
        spark.createDataFrame(pairs, "one string, other string, like int"),
        {"a": "one", "b": "other"}, {"near": ("a", "b")},
    ).collect()
    assert [r.near for r in found] == [float((one or "") == (other or "")) for one, other, _ in pairs]
    half = fingerprints.shared(*(fingerprints.written(*fingerprints.winnow("".join(map(str, r)))) for r in (range(400), range(200, 600))))
    assert 0.3 < half < 0.7
