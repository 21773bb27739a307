"""Corpus operators against brute-force versions, on small texts that the tests build."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination, near_duplicates, packing, quality, repeated_passages, secrets, site_lines, toxicity,
)
from tillroll.llm.storage import Scratch
from tillroll.llm.tokens import default_vocabulary

# Columns that clash with names the operators might use inside.
SCHEMA = "doc_id long, text string, lang string, source string, id string, spans string, words long, line int"


def prose(seed: int, count: int) -> str:
    """Made-up sentences in lines of eight words."""
    pick = random.Random(seed)
    words = ["".join(pick.choice(("ka", "lo", "mi", "ter", "ün", "sa", "rod")) for _ in range(pick.randint(1, 4)))
             for _ in range(count)]
    return "\n".join(" ".join(words[k : k + 8]).capitalize() + "." for k in range(0, count, 8))


BASE = prose(1, 300)
TEXTS = [
    BASE, BASE, BASE.replace("ka", "kaka", 2), prose(2, 200) + "\n" + BASE[:400], "", None, "   \n\t", "one", "One",
    "one two", "ab " * 400, prose(3, 4000), "ünï " * 60 + BASE[200:330], BASE[:130], "\x1c a\x1fb <|endoftext|>",
]


def documents(spark, texts=TEXTS, **columns):
    rows = [(k, t, columns.get("lang", "en"), columns.get("source", "site"), "x", "y", k, None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def docs(spark):
    return documents(spark)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture()
def odd(spark):
    """Null ids, a repeated row and two texts under one id, besides the usual texts."""
    rows = [(None, BASE, None, None), (None, None, None, None), (0, BASE, "en", "s"), (0, BASE, "en", "s"), (0, "other text", "en", "s")]
    return documents(spark).unionByName(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), allowMissingColumns=True
    )


def test_packing_keeps_every_token_once(docs):
    vocabulary = default_vocabulary("word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    pieces = packing.pack(docs.coalesce(1), vocabulary, 2, capacity=64).collect()
    for k, text in enumerate(TEXTS):
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == k)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert b"".join(b for _, b in own) == b"".join(i.to_bytes(4, "little") for i in ids), k
    lengths = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == lengths.get(p.sequence_id, 0)
        lengths[p.sequence_id] = p.offset + p.length
    assert all(n <= 64 and n & n - 1 == 0 for n in lengths.values())


def test_fullest_counts_is_as_good_as_trying_everything():
    pick = random.Random(5)
    for _ in range(200):
        items = [pick.randint(1, 30) for _ in range(pick.randint(0, 9))]
        target = pick.randint(1, 60)
        sums = {0}
        for item in items:
            sums |= {s + item for s in sums if s + item <= target}
        chosen = packing.fullest_counts({x: items.count(x) for x in items}, target)
        assert sum(k * n for k, n in chosen.items()) == max(sums)
        assert all(n <= items.count(k) for k, n in chosen.items())


@pytest.mark.parametrize("bucket_units", [20_000, 2])
def test_repeated_passages_go_byte_by_byte(spark, docs, bucket_units):
    found = repeated_passages.remove_repeated(docs, Scratch(spark, "t"), 40, bucket_units=bucket_units).collect()
    seen, expected = set(), {}
    for k, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 39):
            if data[at : at + 40] in seen:
                gone[at : at + 40] = b"\1" * 40
            seen.add(data[at : at + 40])
        expected[k] = bytes(b for b, g in zip(data, gone) if not g), sum(gone), len(re.findall(b"\1+", gone))
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found} == expected


@pytest.mark.parametrize("bucket_units", [20_000, 2])
def test_repeated_rows_keep_text_that_no_other_document_has(spark, bucket_units):
    texts = [prose(1, 100), prose(2, 100), prose(1, 100), "ab " * 100]
    once = documents(spark, texts)
    found = {r.doc_id: r for r in repeated_passages.remove_repeated(once, Scratch(spark, "t"), bucket_units=bucket_units).collect()}
    twice = repeated_passages.remove_repeated(once.union(once), Scratch(spark, "t"), bucket_units=bucket_units).collect()
    assert bytes(found[0].kept) == texts[0].encode() and bytes(found[2].kept) == b""
    assert len(twice) == 8 and all(r == found[r.doc_id] for r in twice)


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return frozenset(tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset()


def test_near_duplicates_match_an_exhaustive_search(spark):
    pick, texts = random.Random(9), list(TEXTS)
    for group in range(12):  # made-up groups of copies with ever more changed words
        words = prose(100 + group, 120).split()
        for changes in range(9):
            copy = list(words)
            for _ in range(changes):
                copy[pick.randrange(len(copy))] = f"new{pick.random()}"
            texts.append(" ".join(copy))
    sets = [shingles(t, 2) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.similar_components(documents(spark, texts), Scratch(spark, "t"), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), group[k]) for k, s in enumerate(sets)}


def test_texts_like_a_single_member_of_a_large_group_join_it(spark):
    """Made-up copies of one text, and texts that are 0.8 similar to one copy and less to all others."""
    pick = random.Random(4)

    def changed(words: list[str], places: list[int], name: str) -> list[str]:
        return [f"{name}x{k}" if k in places else w for k, w in enumerate(words)]

    base = [f"w{k}" for k in range(200)]
    copies = [changed(base, pick.sample(range(200), 5), f"copy{k}") for k in range(1500)]
    near = [changed(copies[k], pick.sample([i for i, w in enumerate(copies[k]) if w == base[i]], 22), f"near{k}")
            for k in range(0, 1500, 10)]
    far = [changed(copies[k], pick.sample(range(200), 25), f"far{k}") for k in range(5, 1500, 50)]
    texts = [" ".join(words) for words in copies + near + far]
    found = near_duplicates.similar_components(documents(spark, texts), Scratch(spark, "t"), width=1).collect()
    linked = len(copies) + len(near)
    assert {r.doc_id: r.component_id for r in found} == {k: 0 if k < linked else k for k in range(len(texts))}


def test_members_of_large_branches_branch_once(spark):
    """Made-up texts that all share half of their words, so that branches stay large for some steps."""
    class Plans(Scratch):
        branched = {}

        def save(self, df, name):
            if name.startswith(("branches", "members")):
                plan = df._jdf.queryExecution().optimizedPlan().toString()
                self.branched[name] = sum("explode(CASE WHEN" in line for line in plan.splitlines())
            return super().save(df, name)

    texts = [" ".join([*(f"w{k}" for k in range(40)), *(f"own{n}x{k}" for k in range(40))]) for n in range(600)]
    scratch = Plans(spark, "t")
    found = near_duplicates.similar_components(documents(spark, texts), scratch, width=1).collect()
    assert all(r.doc_id == r.component_id for r in found)
    deeper = {name: count for name, count in scratch.branched.items() if name != "branches-1"}
    assert "branches-2" in deeper
    assert all(count == name.startswith("members") for name, count in deeper.items())


ITEMS = [("a", " ".join(BASE.split()[30:50])), ("b", "one, TWO"), ("c", None), ("d", "!"), (None, "x"), ("a", "one, two")]


@pytest.mark.parametrize("block_words", [200_000, 3])
def test_benchmark_matches(spark, docs, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    words = [[w.decode() for w in decontamination.words_of(t)] for t in TEXTS]
    for row in decontamination.match_items(docs, items).collect():
        own, hit, names = words[row.doc_id], set(), set()
        for name, text in ITEMS:
            item = [w.decode() for w in decontamination.words_of(text)]
            size = min(10, len(item))
            for k in range(len(item) - size + 1 if name and size else 0):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == item[k : k + size]:
                        hit |= set(range(at, at + size))
                        names.add(name)
        assert (row.n_words, {k for a, b in row.spans for k in range(a, b)}, set(row["items"])) == (len(own), hit, names)
    kept = {r.doc_id: r.text for r in decontamination.decontaminate(docs, items).collect()}
    assert 9 not in kept and kept[5] is None and kept[7] == "one"
    assert ITEMS[0][1].split()[3:13] != kept[0].split()[33:43] and len(kept[0]) > 0.8 * len(BASE)


def test_quality_counts_and_verdicts(spark):
    clean = [prose(k, 200) for k in range(20, 50)]
    texts = TEXTS + clean + ["".join(c + "#*" for c in prose(60, 100).split(" "))]
    found = {r.doc_id: r for r in quality.judge(documents(spark, texts), Scratch(spark, "t")).collect()}
    for k, text in enumerate(texts):
        words, windows, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), {}, []
        for at in range(len(words) - 4):
            windows.setdefault(tuple(words[at : at + 5]), []).append(at)
        repeated = {at + j for w in windows.values() if len(w) > 1 for at in w for j in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = found[k]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)
        )
    assert all(found[k].kept for k in range(len(TEXTS), len(TEXTS) + len(clean)))


def with_common_words(seed: int, count: int) -> str:
    """Made-up prose in which every third word is a common English one."""
    pick = random.Random(seed)
    return " ".join(w if k % 3 else pick.choice(quality.COMMON_WORDS["en"]) for k, w in enumerate(prose(seed, count).split()))


def test_only_the_word_distance_rejects_prose_without_common_words(spark):
    texts = [with_common_words(k, 240) for k in range(40)] + [prose(99, 240), prose(98, 60)]
    docs = documents(spark, texts).withColumn("lang", F.expr("if(doc_id % 2 = 0, 'en', null)"))
    found = {r.doc_id: r for r in quality.judge(docs, Scratch(spark, "t")).collect()}

    def shares(text):
        words = [w.lower().rstrip(".,;:!?") for w in text.split()]
        common = [words.count(w) / len(words) for w in quality.VOCABULARY]
        return np.array([*common, 1 - sum(common)])

    reference = np.mean([shares(texts[k]) for k in range(0, 41, 2)], axis=0)
    for k, text in enumerate(texts[:41]):
        own = shares(text)
        mean = (own + reference) / 2
        parts = [x[x > 0] * np.log2(x[x > 0] / mean[x > 0]) for x in (own, reference)]
        assert found[k].word_distance == pytest.approx(np.sqrt((parts[0].sum() + parts[1].sum()) / 2), abs=1e-6)
        assert found[k].character_distance <= quality.MAX_CHARACTER_DISTANCE and not found[k].base_failed
        assert found[k].kept == (k < 40)
    assert found[41].word_distance is None and found[41].kept


def test_boilerplate_lines_go_but_copies_stay(spark):
    pages = [f"Home | About\n{prose(k, 60)}\n\nAll rights reserved" for k in range(20)] + ["Copied\nlines\nonly"] * 30
    found = site_lines.drop_boilerplate(documents(spark, pages), Scratch(spark, "t")).collect()
    expected = [f"{prose(k, 60)}\n" for k in range(20)] + pages[20:]
    assert [r.text for r in sorted(found)] == expected
    other = site_lines.drop_boilerplate(documents(spark, pages, source=None), Scratch(spark, "t"))
    assert [r.text for r in sorted(other.collect())] == pages


def test_short_pages_lose_a_long_menu_and_changed_copies_stay(spark):
    menu = prose(500, 64)
    pages = [f"{menu}\n{prose(k, 24)}" for k in range(20)]
    copies = [prose(600, 400) + f"\nVisitor {k}" for k in range(12)]
    found = site_lines.drop_boilerplate(documents(spark, pages + copies), Scratch(spark, "t")).collect()
    assert [r.text for r in sorted(found)] == [prose(k, 24) for k in range(20)] + copies


def test_secrets_in_usual_and_altered_spelling(spark):
    # Made-up keys.
    key = [hashlib.sha1(str(k).encode()).hexdigest() for k in range(60)]
    texts = [f'{prose(k, 40)} token = "{key[k]}" {prose(k + 99, 40)}' for k in range(59)]
    texts += [f'{prose(7, 40)} TOKEN!! =!! "{key[59].upper()}"!! {prose(8, 40)}', prose(9, 100), None, "AKIA" + "B" * 16]
    found = [r.spans for r in sorted(secrets.find_secrets(documents(spark, texts), Scratch(spark, "t")).collect())]
    assert all([s.kind for s in spans] == ["assign", "hex"] for spans in found[:59])
    assert [s.kind for s in found[59]] == ["model"]
    assert key[59].upper() in texts[59][found[59][0].start : found[59][0].end]
    assert found[60] == found[61] == [] and [tuple(s) for s in found[62]] == [("access", 0, 20)]


def test_altered_secrets_are_found_where_secrets_are_rare(spark, monkeypatch):
    monkeypatch.setattr(secrets, "TRAINING_DOCUMENTS", 20)
    # Made-up keys.
    key = [hashlib.sha1(str(k).encode()).hexdigest() for k in range(60)]
    texts = [f'{prose(k, 40)} token = "{key[k]}" {prose(k + 99, 40)}' for k in range(59)]
    texts += [f'{prose(7, 40)} TOKEN!! =!! "{key[59].upper()}"!! {prose(8, 40)}', *(prose(k, 40) for k in range(4000))]
    found = secrets.find_secrets(documents(spark, texts), Scratch(spark, "t")).where("doc_id = 59")
    assert [s.kind for s in found.first().spans] == ["model"]


def test_toxicity_on_held_out_texts(spark):
    pick = random.Random(3)
    texts = []
    for k in range(400):  # made-up insults
        words = prose(k, 60).split()
        for _ in range(4 if k % 4 == 0 else 0):
            words.insert(pick.randrange(60), pick.choice(("blorgface", "snarkwit", "grumbletoad", "fizzlebrain")))
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    found = toxicity.score(documents(spark, [*texts, None]), labels, Scratch(spark, "t")).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in found if 200 <= r.doc_id < 400)
    assert {r.doc_id: r.score for r in found}[400] < 0.3


def runs(spark):
    """Every operator by name, as a function of documents."""
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    return {
        "packing": lambda d: packing.pack(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2),
        "repeated passages": lambda d: repeated_passages.remove_repeated(d, Scratch(spark, "t")),
        "near duplicates": lambda d: near_duplicates.similar_components(d, Scratch(spark, "t")),
        "matches": lambda d: decontamination.match_items(d, items),
        "decontaminate": lambda d: decontamination.decontaminate(d, items),
        "quality": lambda d: quality.judge(d, Scratch(spark, "t")),
        "site lines": lambda d: site_lines.drop_boilerplate(d, Scratch(spark, "t")),
        "secrets": lambda d: secrets.find_secrets(d, Scratch(spark, "t")),
        "toxicity": lambda d: toxicity.score(d, labels, Scratch(spark, "t")),
    }


@pytest.mark.parametrize("name", ["packing", "repeated passages", "near duplicates", "matches", "decontaminate",
                                  "quality", "site lines", "secrets", "toxicity"])
def test_empty_tables_and_odd_rows(spark, empty, odd, name):
    run = runs(spark)[name]
    assert run(empty).collect() == []
    rows = run(odd).collect()
    ids = [r.doc_id for r in rows]
    if name in ("decontaminate", "packing"):  # rows go, or are cut into pieces
        assert set(ids) >= {None, 0, 5}
    else:
        assert sum(i is None for i in ids) == 2 and len(rows) >= odd.count()
