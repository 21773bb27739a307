"""Corpus jobs over the source tables `documents`, `pages`, `labels` and `benchmark`.

Each job takes a Spark session and the folder of source tables and returns a DataFrame
with one row per document, page or piece. The operators behind them are in the other
modules of this package and keep their fuller outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    archive_writer, decontamination, near_duplicates, packing, quality, repeated_passages, secrets, site_lines,
    token_counts, toxicity, url_filters, web_archives,
)
from tillroll.llm.storage import Scratch
from tillroll.llm.tokens import default_vocabulary
from tillroll.sources.tables import read_source

# The lower-case word vocabulary, and the id that ends a document in packed sequences.
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 2

# The byte-level vocabulary that tokens are counted in, and the context that texts should fit.
BYTE_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    pieces = packing.pack(
        read_source(spark, source_dir, "documents"), default_vocabulary(WORD_VOCABULARY), END_ID
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they are from."""
    matches = decontamination.match_items(
        read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark")
    )
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return matches.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition counts, distance from ordinary language and verdict of each document."""
    return quality.judge(read_source(spark, source_dir, "documents"), Scratch(spark, "quality"))


def site_relative_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    docs = read_source(spark, source_dir, "documents")
    return site_lines.drop_boilerplate(docs, Scratch(spark, "site-lines"), dropped_column="n_dropped_lines")


# Labels of a quarter of the documents are kept back to measure scores on.
HELD_OUT_REMAINDER = 2
TOXIC_SCORE = 0.3


def held_out(doc_id: str) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == HELD_OUT_REMAINDER, F.lit(False))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and verdict of each document, and whether its label was kept back."""
    scores = toxicity.score(
        read_source(spark, source_dir, "documents"),
        read_source(spark, source_dir, "labels").where(~held_out("doc_id")),
        Scratch(spark, "toxicity"),
    )
    return scores.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near-duplicates of each document, by its pairs of neighbouring words."""
    groups = near_duplicates.similar_components(
        read_source(spark, source_dir, "documents"), Scratch(spark, "near-duplicates"), width=2
    )
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def repeated_passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of each document that stand in passages of 100 bytes seen earlier."""
    cut = repeated_passages.remove_repeated(
        read_source(spark, source_dir, "documents"), Scratch(spark, "repeated-passages")
    )
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's place in the link graph."""
    return url_filters.judge_pages(read_source(spark, source_dir, "pages"), URL_RULES, Scratch(spark, "url-filters"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in each document: counts and a digest of pattern finds, and all spans."""
    found = secrets.find_secrets(read_source(spark, source_dir, "documents"), Scratch(spark, "secrets"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("assign", "access", "hex")]
    base = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context."""
    counts = token_counts.count_tokens(
        read_source(spark, source_dir, "documents"), default_vocabulary(BYTE_VOCABULARY)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page archived as a WARC record, and what the archives say about it."""
    scratch = Scratch(spark, "web-archives")
    pages = read_source(spark, source_dir, "pages").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    packages = archive_writer.write_packages(archive_writer.with_originals(pages), f"{scratch.root}/packages")
    records = web_archives.read_records(scratch.save(packages, "paths"))
    described = web_archives.resolve_revisits(scratch.save(web_archives.without_payloads(records), "records"))

    def page(column: str) -> Column:
        return F.regexp_extract(column, rf"^<{archive_writer.RECORD_ID}(-?\d+)>$", 1).try_cast("long")

    return described.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )
