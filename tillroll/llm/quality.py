"""Quality rules for documents: repetition counts and distance from ordinary language.

The second rule compares two histograms of each document with references learned from
all documents of a language: shares of character classes, and shares of common words among
all words, with the other words as one more class. The distance is Jensen-Shannon's, from 0
(equal) to 1 (disjoint).
A document is judged by the reference it is closest to, so a wrong language mark or a
text in two languages does not count against it. Everything is built-in expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Character classes of the Latin alphabet; all other characters make one more class.
# Digits count in none: a phone number or key in a short text says nothing of its prose.
LATIN_CAPITALS = "".join(map(chr, [*range(0xC0, 0xD7), *range(0xD8, 0xDF)]))
CHARACTER_CLASSES = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ" + LATIN_CAPITALS,
    "lower": "abcdefghijklmnopqrstuvwxyzß" + LATIN_CAPITALS.lower(),
    "stop": ".,;:!?'\"()-",
}

# Frequent function words of the languages that have a reference.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was as with be by on are this an from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au avec".split(),
    "es": "de la que el en y a los del se las por un para con no una su al es".split(),
}
VOCABULARY = sorted({w for group in COMMON_WORDS.values() for w in group})

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Below these sizes a histogram says too little to reject a text.
MIN_CHARACTERS = 200
MIN_JUDGED_WORDS = 100

MAX_CHARACTER_DISTANCE = 0.16
# A text without any common word is about 0.38 from ordinary language.
MAX_WORD_DISTANCE = 0.37


def words(text: Column) -> Column:
    """Runs of characters other than white space."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+")
    )


def count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(placed: str, width: int) -> Column:
    """Words covered by windows that occur twice or more.

    `placed` names a column with the sorted (hash, position) pairs of a text's windows, so
    equal windows are neighbours; null means that no window occurs twice.
    """
    pairs = F.col(placed)
    repeated = F.zip_with(
        pairs, F.slice(pairs, 2, F.greatest(F.size(pairs), F.lit(1))),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
    )
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(repeated, lambda p: p.isNotNull()))))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")),
        lambda s, i: F.struct(
            (s["n"] + F.least(F.lit(width), i - s["last"])).alias("n"), i.alias("last")
        ),
        lambda s: s["n"],
    )
    return F.coalesce(covered, F.lit(0))


def character_shares(counts: list[Column], total: Column) -> Column:
    """Shares of the character classes among `total` characters, what is left over last."""
    other = total - reduce(lambda a, b: a + b, counts)
    return F.array(*(n / F.greatest(total, F.lit(1)) for n in [*counts, other]))


def measures(docs: DataFrame, id_column: str, text_column: str, language_column: str) -> DataFrame:
    """Counts and histograms of each document; no row leaves its task.

    `characters` holds shares in the order of CHARACTER_CLASSES, `common_words` the words
    of VOCABULARY that occur with their counts.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    width = 5
    split = docs.select(F.col(id_column).alias("id"), F.col(language_column).alias("lang"),
                        text.alias("text"), words(text).alias("words"))
    plain = F.transform("words", lambda w: F.rtrim(F.lower(w), F.lit(".,;:!?")))
    hashed = split.select(
        "id", "lang", "text", F.size("words").cast("long").alias("n_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter(plain, lambda w: w.isin(VOCABULARY)).alias("common"),
    )
    windows = F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - (width - 1), F.lit(0))),
        lambda _, i: F.xxhash64(*(F.get("hashes", i + k) for k in range(width))),
    )
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    listed = hashed.select("*", windows.alias("windows"), lines.alias("lines"),
                           F.length(F.translate("text", SPACES, "")).alias("total"))
    placed = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    found = F.col("common")
    counts = [count_of(F.col("text"), members) for members in CHARACTER_CLASSES.values()]
    return listed.select("*", placed.alias("placed")).select(
        "id", "lang", "n_words", F.col("total").cast("long").alias("word_chars"),
        count_of(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words("placed", width).cast("long").alias("n_repeat_words"),
        character_shares(counts, F.col("total") - count_of(F.col("text"), "0123456789")).alias("characters"),
        F.size(found).alias("n_common"),
        F.transform(
            F.array_distinct(found),
            lambda w: F.struct(w.alias("word"), (F.size(found) - F.size(F.array_remove(found, w))).alias("n")),
        ).alias("common_words"),
    )


def divergence_term(share: Column, mean: Column) -> Column:
    return F.when(share > 0, share * F.log2(share / mean)).otherwise(0.0)


def character_distance(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance of two histograms over the same classes."""
    parts = F.lit(0.0)
    for k, q in enumerate(reference):
        p = F.get(shares, F.lit(k))
        parts += divergence_term(p, (p + q) / 2) + divergence_term(F.lit(q), (p + q) / 2)
    return F.sqrt(F.greatest(parts / 2, F.lit(0.0)))


def word_distance(counts: Column, common: Column, total: Column, reference: dict[str, float]) -> Column:
    """Jensen-Shannon distance of a text's words from a reference.

    `common` of the `total` words are common ones; all others are one class, which has the
    share that `reference` leaves. A reference word that the text lacks adds its whole
    share, so only words that occur are visited.
    """
    shares = F.create_map(*(F.lit(x) for pair in reference.items() for x in pair))
    known = sum(reference.values())
    p_other, q_other = 1 - common / F.greatest(total, F.lit(1)), F.lit(1 - known)
    mean = (p_other + q_other) / 2
    start = F.lit(known) + divergence_term(p_other, mean) + divergence_term(q_other, mean)

    def add(state: Column, entry: Column) -> Column:
        p, q = entry["n"] / total, F.coalesce(F.element_at(shares, entry["word"]), F.lit(0.0))
        return state + divergence_term(p, (p + q) / 2) + divergence_term(q, (p + q) / 2) - q

    return F.sqrt(F.greatest(F.aggregate(counts, start, add) / 2, F.lit(0.0)))


def references(measured: DataFrame) -> dict[str, tuple[list[float], dict[str, float]]]:
    """Mean histograms of each language in COMMON_WORDS, over all its long enough documents."""
    usable = measured.where(
        (F.col("n_words") >= MIN_JUDGED_WORDS) & (F.col("word_chars") >= MIN_CHARACTERS)
        & F.col("lang").isin(list(COMMON_WORDS))
    )
    classes = [F.avg(F.get("characters", F.lit(k))) for k in range(len(CHARACTER_CLASSES) + 1)]
    characters = usable.groupBy("lang").agg(F.array(*classes).alias("shares"), F.count(F.lit(1)).alias("n")).collect()
    shares = (
        usable.select("lang", "n_words", F.explode("common_words").alias("w"))
        .groupBy("lang", F.col("w.word").alias("word"))
        .agg(F.sum(F.col("w.n") / F.col("n_words")).alias("share"))
        .collect()
    )
    result = {}
    for row in characters:
        own = dict.fromkeys(VOCABULARY, 0.0) | {r["word"]: r["share"] for r in shares if r["lang"] == row["lang"]}
        result[row["lang"]] = row["shares"], {w: s / row["n"] for w, s in sorted(own.items())}
    return dict(sorted(result.items()))


def judge(docs: DataFrame, scratch: Scratch, id_column: str = "doc_id", text_column: str = "text",
          language_column: str = "lang") -> DataFrame:
    """Counts, distances and verdict of every document row.

    Returns the id, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`,
    `base_failed` (too few words, or too many of them repeated), `character_distance`,
    `word_distance` and `kept`. A distance is null where the text is too short for it or is
    marked with a language that has no reference; a null distance never rejects. Texts
    without a language mark are judged like others. Null and empty texts have no words and
    so fail. Repeated rows are judged alike, each on its own.
    """
    measured = scratch.save(measures(docs, id_column, text_column, language_column), "measures")
    known = references(measured)

    has_reference = F.col("lang").isNull() | F.col("lang").isin(list(known))

    def nearest(distances: list[Column], enough: Column) -> Column:
        return F.when(enough & has_reference, F.array_min(F.array(*distances))).cast("double")

    by_character = [character_distance(F.col("characters"), c) for c, _ in known.values()]
    by_word = [word_distance(F.col("common_words"), F.col("n_common"), F.col("n_words"), w) for _, w in known.values()]
    judged = measured.select(
        "*",
        ((F.col("n_words") < MIN_WORDS)
         | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"),
        nearest(by_character, F.col("word_chars") >= MIN_CHARACTERS).alias("character_distance"),
        nearest(by_word, F.col("n_words") >= MIN_JUDGED_WORDS).alias("word_distance"),
    )
    ordinary = (F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE
    )
    return judged.select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "character_distance", "word_distance",
        (~F.col("base_failed") & ordinary).alias("kept"),
    )
