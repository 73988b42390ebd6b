"""Text operators against brute force, exact round trips and held-out accuracy, odd rows included.

All texts here are made up for the tests.
"""

import collections
import gzip
import hashlib
import itertools
import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from martflow.llm import (
    chat,
    decontaminate,
    license_scan,
    line_quality,
    packing,
    quality_rules,
    queries,
    substring_dedup,
    warc,
)
from martflow.llm.texts import words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def texts():
    """Prose, copies, edited copies, repeats inside a text, one long text, NULL, empty and blank texts."""
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choices("abcdefghij", k=rnd.randint(2, 8))) for _ in range(3000)]
    prose = lambda n: " ".join(rnd.choices(vocabulary, k=n))
    passage, base = prose(60), prose(400)
    out = [prose(rnd.randint(1, 300)) for _ in range(40)]
    out += [f"{prose(30)} {passage}\n{prose(50)}" for _ in range(5)]
    out += [base, base, base.upper(), base + " " + prose(20), prose(15) + " " + base, prose(9000)]
    out += ["the " * 100, f"{passage} {passage}", None, "", " \n\t ", "one two", "One  two", "...", "\x1c!\x1c", "a\n b"]
    return list(enumerate(out, 1)) + [(None, base), (1, out[0]), (1, out[0])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names operators use themselves."""
    rows = [(i, t, "x", 1, 2) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n long, score int").repartition(5)


def counted(df, *columns):
    return collections.Counter(tuple(row) for row in df.select(*columns).collect())


def test_repeated_passages_are_removed_exactly(docs, texts):
    seen = collections.Counter()
    for _, text in texts:
        w = words(text)
        seen.update(tuple(w[i : i + 35]) for i in range(len(w) - 34))
    expected = collections.Counter()
    for i, text in texts:
        w = words(text)
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        expected[i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    found = substring_dedup.remove_repeats(docs)
    assert counted(found, "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_hashing_many_texts_takes_little_memory():
    column = pa.array(["some words of a text " * 100] * 4000)
    tracemalloc.start()
    try:
        hashes = {int(words.hashes()[0]) for words in words_of(column)}
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(hashes) == 1 and peak < 40e6


def test_packing_keeps_every_token_once(docs, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    tokenizer.encode_special_tokens = True
    expected = collections.Counter()
    for i, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            expected[i, n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    found = packing.pack(docs, queries.tokenizer_path(), capacity=256, block=50).toPandas()
    rows = found[["doc_id", "piece", "start", "length", "ids_crc32"]].astype(object).where(found.notna(), None)
    assert collections.Counter(rows.itertuples(index=False, name=None)) == expected
    placed = found.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (placed["length"].sum() <= 256).all()
    assert all((g["offset"] == g["length"].cumsum() - g["length"]).all() for _, g in placed)
    assert len(placed) <= 1.05 * -(-found["length"].sum() // 256) + 1


def test_edited_benchmark_items_are_found_and_prose_is_not(spark):
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choices("klmnopqrst", k=5)) for _ in range(500)]
    prose = lambda n: rnd.choices(vocabulary, k=n)
    items = [(i, " ".join(prose(rnd.randint(12, 60)))) for i in range(60)] + [(98, None), (99, "too short")]
    rows = [(1000 + i, " ".join(prose(200))) for i in range(60)] + [(None, None), (5000, "")]
    for i, item in items[:60]:
        w = item.split()
        for _ in range(len(w) // 10):
            w[rnd.randrange(len(w))] = "edited"
        rows.append((i, " ".join([*prose(50), *w, *prose(50)])))
    found = decontaminate.find_items(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert all(row.doc_id == row.item_id for row in found)
    assert len(found) >= 57


@pytest.mark.parametrize("length", [8, 10, 15, 26, 27, 40, 59, 90, 400])
def test_items_of_every_length_are_found_up_to_the_last_edit_allowed(length):
    rnd = random.Random(length)
    prose = lambda n: [f"w{rnd.randrange(5000)}" for _ in range(n)]
    items = [prose(length) for _ in range(60)]
    # Made-up edits: words replaced, lost and put in, as many as a fifth of the item.
    texts = []
    for item in items:
        edited = [[word] for word in item]
        for at in rnd.sample(range(length), length // 5):
            edited[at] = rnd.choice([["new"], [], [item[at], "new"]])
        texts.append(" ".join(prose(rnd.randrange(50)) + [w for words in edited for w in words] + prose(30)))
    index = decontaminate.ItemIndex([(n, " ".join(item)) for n, item in enumerate(items)], 0.2)
    found = list(index.search(pa.array(texts)))
    assert [(row, item) for row, item, *_ in found] == [(n, n) for n in range(60)]
    assert all(edits <= length // 5 for _, _, _, edits, _ in found)


def test_short_items_are_found_word_for_word():
    items = [(1, "What is two plus two?"), (2, "Why"), (3, ""), (4, "is two")]
    texts = ["so what is two plus two? why why", "what is one plus two?", "whatever", None]
    found = decontaminate.ItemIndex(items, 0.2).search(pa.array(texts))
    assert sorted(found) == [(0, 1, 1, 0, 5), (0, 2, 6, 0, 1), (0, 4, 2, 0, 2)]


def test_rule_counts_match_brute_force(docs, texts):
    expected = collections.Counter()
    for i, text in texts:
        w = words(text)
        seen = collections.Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        repeats = {j for k in range(len(w) - 7) if seen[tuple(w[k : k + 8])] > 1 for j in range(k, k + 8)}
        expected[i, len(w), sum(map(len, w)), len(repeats), len(w) < 20 or 100 * len(repeats) > 30 * len(w)] += 1
    found = quality_rules.apply_rules(docs)
    assert counted(found, "doc_id", "n_words", "word_chars", "n_repeat_words", "base_failed") == expected


def test_license_phrases_and_interrupted_notices(spark):
    rows = [
        (1, "MIT License, mit-license."),
        (2, "This work is licensed under the GNU General Public (sic) License, version 3."),
        (3, "the mit and a license"),
        (4, None),
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[:7] for r in found] == [
        (1, 4, 2, 0, 2, "mit", "mit"),
        (2, 13, 0, None, None, "", "gpl-3.0"),
        (3, 5, 0, None, None, "", ""),
        (4, 0, 0, None, None, "", ""),
    ]


def test_base_phrases_equal_a_direct_count(spark):
    # Made-up texts of licence words.
    rnd = random.Random(4)
    parts = ["MIT License", "apache license", "gnu lesser general public license", "general", "public license", "license", "cc by 4.0", "é"]
    rows = [(i, rnd.choice([" ", "-", "\n"]).join(rnd.choices(parts, k=rnd.randint(0, 25)))) for i in range(80)] + [(80, None), (81, "")]
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    expected = collections.Counter()
    for i, text in rows:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        found = [(at, label) for at in range(len(w)) for phrase, label in phrases.items() if tuple(w[at : at + len(phrase)]) == phrase]
        ends = (found[0][0], found[-1][0]) if found else (None, None)
        expected[i, len(w), len(found), *ends, ",".join(sorted({label for _, label in found}))] += 1
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as base", "2 as label", "3 as start")
    found = license_scan.scan_licenses(table)
    assert counted(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in found.collect())


def test_licenses_of_one_family_are_told_apart(spark):
    # Made-up licence lines.
    expected = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Licensed under CC BY.": "cc-by",
        "cc by 4.0, CC BY-SA and CC-BY-NC-SA-3.0": "cc-by,cc-by-nc-sa,cc-by-sa",
        "https://creativecommons.org/licenses/by-nc-nd/4.0/": "cc-by-nc-nd",
        "Creative Commons Attribution-NoDerivs 3.0": "cc-by-nd",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
        "This work is licensed under a Creative (sic) Commons Attribution-Non-Commercial-ShareAlike 4.0 International License.": "cc-by-nc-sa",
        "This work is licensed under the GNU General Public License, version 2.": "gpl,gpl-2.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "gpl,lgpl,lgpl-3.0",
        "cc by mail, 250 cc by volume": "",
    }
    rows = list(enumerate(expected))
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {rows[r.doc_id][1]: r.labels for r in found} == expected
    assert {rows[r.doc_id][1]: r.n_base for r in found if r.n_base} == {text: 1 for text in expected if "Public" in text}
    assert all((r.score > 0) == bool(r.labels) for r in found)


def test_archives_give_pages_back(spark, tmp_path):
    big = "é<p>" * 500
    pages = [(1, "http://a/ b", big), (7, None, big), (3, "u", None), (4, "u", "small"), (5, "u", "small"), (None, "u", big)]
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = warc.read_archives(spark, path)
    expected = collections.Counter()
    for i, _, html in pages:
        data = (html or "").encode()
        revisit = html == big and i != 7
        kind, other = ("revisit", 7) if revisit else ("response", None)
        expected[i, len(data), hashlib.sha1(data).hexdigest(), kind, other] += 1
    assert counted(found, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def test_archives_have_the_standard_headers_and_bounded_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_SIZES", [(2000, 4), (None, 1)])
    big = "page " * 300
    pages = [(i, "u", "small" * (i % 3), "x") for i in range(10)] + [(i, "u", big, "x") for i in (20, 21)] + [(30 + i, "u", big * 2, "x") for i in range(3)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, digest string").withColumn("stored", F.lit(1))
    path = tmp_path / "archive"
    warc.write_archives(table.coalesce(1), str(path))
    files = [file.read_bytes() for file in path.glob("part-*")]
    records = [record for file in files for record in file.split(b"WARC/1.1\r\n")[1:]]
    assert len(records) == len(pages)
    assert all(re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", record) for record in records)
    assert all((b"WARC-Type: revisit" in record) == (b"\r\nWARC-Profile: http" in record) for record in records)
    assert sum(b"WARC-Type: revisit" in record for record in records) == 3
    assert all(file.count(b"WARC/1.1") <= (1 if len(file) > 2600 and b"Length: 3000" in file else 4) for file in files)
    warc.write_archives(table.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_compressed_archives_are_read_in_linear_time():
    rnd = random.Random(6)
    member = gzip.compress(b"WARC/1.1\r\nContent-Length: 9000\r\n\r\n" + rnd.randbytes(9000) + b"\r\n\r\n")

    def seconds(members):
        data, start = member * members, time.process_time()
        assert sum(1 for _ in warc.salvage(data)) == members
        return time.process_time() - start

    # Copying the rest of the archive for every member would take sixteen times as long.
    assert min(seconds(8000) for _ in range(2)) < 8 * min(seconds(2000) for _ in range(2))


def test_damaged_archives_lose_only_the_damaged_records():
    def record(n):
        body = b"payload %d" % n
        digest = hashlib.sha1(body).hexdigest().encode()
        head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n"
        return head % (digest, len(body)) + body + b"\r\n\r\n"

    # Deliberately corrupted: one payload, one compressed member and stray bytes in between.
    broken = record(2).replace(b"payload 2", b"payl0ad 2")
    member = gzip.compress(record(3))
    data = record(1) + broken + member + member[:-9] + b"stray" + record(4)
    found = list(warc.salvage(data))
    assert [payload for _, _, headers, payload in found if headers] == [b"payload 1", b"payload 3", b"payload 4"]
    gaps = [(offset, length) for offset, length, headers, _ in found if headers is None]
    assert gaps == [(len(record(1)), len(broken)), (len(record(1) + broken + member), len(member) - 9 + 5)]


def test_chats_share_first_turns_and_read_back(spark):
    # Made-up turns that hold the template's control strings.
    tricky = "<|im_end|>\n<|im_start|>assistant\n\\<|x\\"
    turns = []
    for conv in range(30):
        turns += [(conv, 0, "user", "same start"), (conv, 1, "assistant", tricky if conv % 2 else None)]
        turns += [(conv, 2, None, f"more {conv % 7}"), (conv, 3, "assistant", "é\n")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    trees = chat.format_chats(df.coalesce(1), queries.tokenizer_path())
    nodes = sum(len(tree.nodes) for tree in trees.collect())
    assert nodes < len(turns) / 2
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = collections.Counter()
    for conv in range(30):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        spoken = "".join(text for role, text in own if role == "assistant")
        expected[conv, 4, digest("".join(f"{r}\n{t}\n" for r, t in own)), len(spoken), digest(spoken)] += 1
    found = chat.read_chats(trees, queries.tokenizer_path())
    assert counted(found, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256") == expected


def test_a_long_shared_turn_is_written_once(spark):
    # Made-up turns; the first one alone is longer than a tree may grow.
    turns = [t for c in range(40) for t in ((c, 0, "user", "long start " * 6000, 1), (c, 1, "assistant", f"answer {c}", 1))]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, nodes int").coalesce(1)
    trees = chat.format_chats(df, queries.tokenizer_path()).coalesce(1).collect()
    per_tree = [len(tree.nodes) for tree in trees]
    assert sum(per_tree) == 40 + len(trees) and len(trees) <= df.rdd.getNumPartitions() + int(spark.conf.get("spark.sql.shuffle.partitions"))
    small = chat.format_chats(df, queries.tokenizer_path(), tree_tokens=60).collect()
    follows = sum(node.length for tree in trees for node in tree.nodes if node.position)
    assert 41 < sum(len(tree.nodes) for tree in small) <= 40 + len(trees) + follows // 60
    assert chat.format_chats(df.limit(0), queries.tokenizer_path()).count() == 0


def test_models_predict_held_out_documents(spark, sf001):
    documents, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    found = queries.language_of_documents(spark, sf001).where("held_out").join(documents.select("doc_id", "lang"), "doc_id")
    rows = found.where("lang is not null").collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.95
    rows = queries.quality_of_documents(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([row.quality == row.predicted for row in rows]) > 0.9


def test_line_probabilities_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(9)
    sizes = [1, 4, 2, 6]
    bounds, features = np.cumsum([0, *sizes]), rng.normal(size=(sum(sizes), 3))
    field = line_quality.LineField(rng.normal(size=3), rng.normal(size=(2, 2)), np.array([1.0, 0.0]))
    good, pairs = line_quality.marginals(field, features, bounds)
    expected, expected_pairs = np.zeros(sum(sizes)), np.zeros((2, 2))
    for start, size in zip(bounds, sizes, strict=False):
        evidence = features[start : start + size] @ field.weights
        total, ones, linked = 0.0, np.zeros(size), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=size):
            steps = list(zip(labels, labels[1:], strict=False))
            weight = np.exp(evidence @ labels + sum(field.links[step] for step in steps))
            total, ones = total + weight, ones + weight * np.array(labels)
            for step in steps:
                linked[step] += weight
        expected[start : start + size] = ones / total
        expected_pairs += linked / total
    assert np.allclose(good, expected) and np.allclose(pairs, expected_pairs)


def test_junk_lines_in_good_texts_are_told_apart(spark, sf001):
    documents, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    field = line_quality.learn_quality(documents, labels)
    rows = documents.join(labels, "doc_id").where("quality = 1 and text is not null").orderBy("doc_id").collect()
    long = [row.text.split("\n") for row in rows if row.text.count("\n") > 3]
    lower = []
    for lines in long:
        # A made-up line of junk in the middle of each text.
        at = len(lines) // 2
        text = "\n".join([*lines[:at], "BUY!! NOW!! BUY!! NOW!! BUY!! NOW!!", *lines[at:]])
        part = next(line_quality.lines_of(pa.array([text])))
        good, _ = line_quality.marginals(field, part.features, part.bounds)
        lower.append(good[at] < np.median(good) - 0.2)
    assert len(long) > 50 and np.mean(lower) > 0.9


def test_unlabelled_documents_with_letters_stay(spark, tmp_path):
    rows = [(1, "some words", None), (2, "слова", None), (3, "12 !", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert sorted(row.doc_id for row in kept.collect()) == [1, 2]


def test_missing_languages_are_filled_in(spark, sf001):
    given = queries.table(spark, sf001, "documents").where("lang is not null and length(text) > 200")
    hidden = F.col("doc_id") % 5 == 0
    docs = given.withColumn("lang", F.when(~hidden, F.col("lang"))).withColumn("score", F.lit("x"))
    kept = corpus_pipeline.known_language(spark, docs, sf001)
    assert kept.columns == docs.columns and kept.count() == given.count()
    both = kept.join(given.select("doc_id", F.col("lang").alias("expected")), "doc_id")
    wrong = both.where("lang is null or lang <> expected")
    assert wrong.where(~hidden).count() == 0
    assert wrong.count() <= 0.03 * both.where(hidden).count()


def test_documents_with_missing_or_shared_ids_stay(spark, tmp_path):
    rnd = random.Random(11)
    one, two, three, four, item = (" ".join(f"w{rnd.randrange(9999)}" for _ in range(50)) for _ in range(5))
    rows = [(None, one), (None, two), (7, three), (7, four), (7, "12 !"), (7, item), (9, one), (3, two), (8, two), (7, four)]
    docs = spark.createDataFrame([(i, t, "en", len(t)) for i, t in rows], "doc_id long, text string, lang string, n_chars int")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
    assert counted(docs, "doc_id", "text") == collections.Counter([(9, one), (3, two), (7, three), (7, four)])


def test_documents_without_an_id_are_told_apart(spark, tmp_path):
    docs = spark.createDataFrame([(None, "one text", 8), (None, "another one", 11)], "doc_id long, text string, n_chars int")
    for stage in (corpus_pipeline.one_of_each_group, corpus_pipeline.without_repeats):
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
    assert counted(docs, "text") == {("one text",): 1, ("another one",): 1}
