"""Periodic runs, dataset manifests and token counts against brute-force versions."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tillroll.llm import manifest, periodic_runs, token_counts
from tillroll.llm.storage import Scratch
from tillroll.llm.tokens import default_vocabulary

SCHEMA = "doc_id long, text string, lang string, id string, row string, tree string, runs long, pos int"


def documents(spark, texts, langs=("en",)):
    rows = [(k, t, langs[k % len(langs)], "x", "y", "z", k, None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


# ---- periodic runs ----


def smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[:-q])


def all_runs(words):
    """Every stretch tried with every period, without any shortcut."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start
            if length >= max(24, 3 * period) and smallest_period(words[start:end]) == period:
                found.append((start, length, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_texts():
    """Made-up texts of few different words, with stretches that repeat."""
    pick = random.Random(5)
    for size in range(1, 90):
        words = [pick.choice("abcdefgh"[: 1 + size % 8]) for _ in range(pick.randint(0, 60))]
        unit = [pick.choice("xyz") for _ in range(size)]
        yield " ".join(words + (unit * 5)[: pick.randint(size, 5 * size)] + words[:7] + unit[:3] * pick.randint(1, 30))


ODD_TEXTS = [
    None, "", " \n\t ", "one", "a " * 23, "a " * 24, "A a " * 20, "la la " * 24, "\x1c x " * 30,
    " ".join(map(str, range(3000))), "ünï cödé " * 2000, "a b " * 12 + "a a b " * 9,
]


def test_runs_equal_a_search_of_all_stretches(spark):
    texts = [*ODD_TEXTS, *repetitive_texts()]
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        words = (text or "").encode().split()
        expected = all_runs(words)
        assert [tuple(r) for r in found[number].runs] == expected, text
        repeated = {k for start, length, period in expected for k in range(start + period, start + length)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in repeated)
        assert found[number].collapsed == kept.decode()


def test_long_periods_are_found_beside_frequent_words():
    unit = [b"the" if k % 3 else str(k).encode() for k in range(700)]
    assert periodic_runs.periodic_runs([b"the"] * 5 + unit * 3 + [b"end"]) == [(5, 2100, 700)]


def test_repeated_rows_and_empty_tables_of_runs(spark):
    docs = documents(spark, ["go " * 30])
    twice = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert [r.collapsed for r in periodic_runs.collapse_runs(twice).collect()] == ["go"] * 3
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


# ---- manifests ----


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, columns):
    return h(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in columns))


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [h(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


def expected_roots(rows, columns):
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row, columns)))
    ordered = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {lang: root_of([digest for *_, digest in sorted(groups[lang])]) for lang in ordered}
    return subroots, root_of([subroots[lang] for lang in ordered])


def check_manifest(docs, scratch):
    columns = ["doc_id", "lang", "text"]
    rows = [r.asDict() for r in docs.collect()]
    subroots, root = expected_roots(rows, columns)
    proven = manifest.build_manifest(docs, columns, scratch, keep=["lang"])
    found = proven.withColumn("again", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(r.leaf for r in found) == sorted(leaf(r, columns) for r in rows)
    assert {(r.subroot, r.root, r.again) for r in found} == {(s, root, root) for s in subroots.values()}
    assert all(r.subroot == subroots[r.lang] for r in found)


def test_manifest_of_trees_larger_than_a_block(spark):
    size = 2 * manifest.BLOCK_NODES + 1
    docs = spark.range(size).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 4000 == 7, "é").when(F.col("id") != 5, "en").alias("lang"),
        F.concat(F.lit("text "), "id").alias("text"), F.lit(0).alias("pos"), F.lit("x").alias("digest"),
    )
    check_manifest(docs, Scratch(spark, "manifest"))


def test_manifest_of_odd_rows(spark):
    docs = documents(spark, ["a", None, "", "a:b", "long " * 50_000], langs=("en", None, "", "-", "="))
    odd = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    check_manifest(odd, Scratch(spark, "manifest"))
    check_manifest(docs.limit(1), Scratch(spark, "manifest"))
    assert manifest.build_manifest(docs.limit(0), ["text"], Scratch(spark, "manifest")).count() == 0


def test_a_changed_row_misses_the_root(spark):
    docs = documents(spark, ["one", "two", "three"])
    proven = manifest.build_manifest(docs, ["text"], Scratch(spark, "manifest"), keep=["text"])
    changed = manifest.row_digest(F.concat("text", F.lit("!")))
    assert not proven.where(manifest.folded(changed, F.col("proof")) == F.col("root")).count()


# ---- token counts ----


def test_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    vocabulary = default_vocabulary("byte_bpe_50k.json")
    pick = random.Random(3)
    signs = ["a", "don't", "'s", " ", "  ", "\n", "\t ", " \n ", "\x1c", "\x85", " ", "　", "12", "½", "é", "é",
             "漢字", "。", "<|endoftext|>", "<|", "_", "🙂", "'", "ll"]
    texts = [None, "", " ", " a", "a ", "word " * 60_000, "x" * 70_000, "ab1,c'd_" * 20_000, "漢字かな。" * 30_000,
             "<|endoftext|>" * 6_000, "a\nb" * 40_000]
    texts += ["".join(pick.choices(signs, k=pick.randint(1, 30))) for _ in range(3000)]
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents(spark, texts), vocabulary).collect()}
    tokenizer = Tokenizer.from_file(vocabulary)
    for number, text in enumerate(texts):
        expected = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert found[number] == (len((text or "").encode()), expected), (text or "")[:80]


def test_repeated_rows_and_empty_tables_of_counts(spark):
    vocabulary = default_vocabulary("byte_bpe_50k.json")
    docs = documents(spark, ["a b"])
    twice = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert [r.n_tokens for r in token_counts.count_tokens(twice, vocabulary).collect()] == [2, 2, 2]
    assert token_counts.count_tokens(docs.limit(0), vocabulary).count() == 0
