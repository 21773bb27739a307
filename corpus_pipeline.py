"""From raw documents to packed training sequences, in stages that each work on what the
stage before has kept.

Usage: `run(spark, folder)`, where the folder holds `documents.parquet`, `labels.parquet`
and `benchmark.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, jobs, near_duplicates, packing, site_lines, toxicity
from tillroll.llm.storage import Scratch
from tillroll.llm.tokens import default_vocabulary
from tillroll.sources.tables import read_source


def without(docs: DataFrame, rejected: DataFrame, scratch: Scratch) -> DataFrame:
    """`docs` without the rows whose doc_id is in `rejected`; rows without an id stay."""
    return docs.join(scratch.save(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(
        *(F.col(f"`{c}`") for c in docs.columns)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    scratch = Scratch(spark, "toxicity")
    labels = read_source(spark, sf_dir, "labels").where(~jobs.held_out("doc_id"))
    scores = toxicity.score(docs, labels, scratch)
    return without(docs, scores.where(F.col("score") >= jobs.TOXIC_SCORE), scratch)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many pages of their source share."""
    return site_lines.drop_boilerplate(docs, Scratch(spark, "site-lines"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    scratch = Scratch(spark, "near-duplicates")
    groups = near_duplicates.similar_components(docs, scratch)
    return without(docs, groups.where("doc_id <> component_id"), scratch)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark's items."""
    return decontamination.decontaminate(docs, read_source(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, placed in training sequences."""
    return packing.pack(docs, default_vocabulary(jobs.WORD_VOCABULARY), jobs.END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_source(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{number}")
        if number:
            scratch.drop(f"stage-{number - 1}")
    return docs
