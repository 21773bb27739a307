"""Scoring texts for toxicity by weak supervision.

1. A lexicon of words and word beginnings that mark toxic texts is learned from labelled
   rows. It is dealt out to a number of lexicon voters; pattern voters join them.
2. A generative label model finds how often each voter speaks up in toxic and in clean
   texts, and how far voters repeat each other, from the vote patterns of all documents.
3. A linear classifier over the lexicon is trained on the model's posterior labels.

Only the text enters a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch
from tillroll.llm.workers import releasing

# Bounds on what is learned from: labelled rows read, documents the classifier sees, and
# lexicon entries.
LABELLED_ROWS = 20_000
TRAINING_ROWS = 20_000
LEXICON_ENTRIES = 600

LEXICON_VOTERS = 12
PATTERN_VOTERS = 2  # shouting in capitals, strings of exclamation marks
VOTERS = LEXICON_VOTERS + PATTERN_VOTERS

# An entry must stand in so many toxic texts and be so much likelier there.
MIN_TOXIC_TEXTS = 3
MIN_LIFT = 8.0

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_KNOWN_WORDS = 300_000


def entries_of(run: str) -> tuple[str, ...]:
    """Lexicon entries that a white-space-free run matches: whole words and beginnings."""
    found: list[str] = []
    for word in _NOT_LETTERS.split(run.lower()):
        if len(word) > 2:
            found.append(f"{word} ")
            found += [word[:k] for k in range(3, min(len(word), 9))]
    return tuple(found)


def labelled_counts(labelled: DataFrame) -> DataFrame:
    """For each entry the toxic and the clean texts that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                counts[toxic].update({e for r in set((text or "").split()) for e in entries_of(r)})
            if len(counts[0]) + len(counts[1]) > 500_000:
                yield result(counts)
                counts = Counter(), Counter()
        yield result(counts)

    def result(counts: tuple[Counter, Counter]) -> pa.RecordBatch:
        keys = list(counts[0].keys() | counts[1].keys())
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), *(pa.array([counts[c][k] for k in keys], pa.int64()) for c in (1, 0))],
            names=["entry", "toxic", "clean"],
        )

    return labelled.mapInArrow(releasing(run), "entry string, toxic long, clean long")


def learn_lexicon(labelled: DataFrame) -> tuple[list[str], float]:
    """The entries that best mark toxic texts, best first, and the share of toxic texts."""
    size = labelled.groupBy("toxic").count().collect()
    n = {r["toxic"]: r["count"] for r in size}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        return [], 0.5 if not n else toxic / (toxic + clean)
    lift = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    best = (
        labelled_counts(labelled).groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= MIN_TOXIC_TEXTS) & (lift >= MIN_LIFT))
        .orderBy((F.col("toxic") * F.log(lift)).desc(), "entry").limit(LEXICON_ENTRIES)
    )
    return [r["entry"] for r in best.collect()], toxic / (toxic + clean)


def find_entries(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """Per document the numbers of the lexicon entries in its text, and its votes as bits."""
    numbers = {entry: k for k, entry in enumerate(lexicon)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            found, votes = [], []
            for value in batch["text"]:
                text, entries = value.as_py() or "", set()
                for word in set(text.split()):
                    hits = known.get(word)
                    if hits is None:
                        if len(known) >= _KNOWN_WORDS:
                            known.clear()
                        hits = known[word] = tuple(numbers[e] for e in entries_of(word) if e in numbers)
                    if hits:
                        entries.update(hits)
                vote = 0
                for k in entries:
                    vote |= 1 << k % LEXICON_VOTERS
                if text.isupper():
                    vote |= 1 << LEXICON_VOTERS
                if "!!" in text:
                    vote |= 1 << LEXICON_VOTERS + 1
                found.append(sorted(entries))
                votes.append(vote)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(found, pa.list_(pa.int32())), pa.array(votes, pa.int32())],
                names=["id", "entries", "votes"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(releasing(run), f"id {kind}, entries array<int>, votes int")


def label_model(patterns: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior probability of toxicity for each vote pattern.

    `patterns` has a row of 0/1 votes per pattern, `counts` the documents with it, `known`
    those labelled clean and toxic. Expectation maximisation estimates each voter's rate
    in both classes; voters that agree more than their class explains share their weight,
    so copies of one signal do not count many times. Labelled documents stay in their class.
    """
    prior = (known[:, 1].sum() + 1) / (known.sum() + 2)
    posterior = (known[:, 1] + prior) / (known.sum(1) + 1)
    open_counts = np.maximum(counts - known.sum(1), 0)
    weight = np.ones(patterns.shape[1])
    for _ in range(rounds):
        rates = []
        for share in (posterior * open_counts + known[:, 1], (1 - posterior) * open_counts + known[:, 0]):
            total = share.sum() + 2
            rate = (share @ patterns + 2 * 0.05) / total
            rates.append(rate)
            if len(rates) == 1:
                centred = (patterns - rate) / np.sqrt(rate * (1 - rate))
                correlation = (centred * share[:, None]).T @ centred / total
                np.fill_diagonal(correlation, 0)
                weight = 1 / (1 + (np.clip(correlation, 0, 1) ** 2).sum(1))
        toxic, clean = rates
        evidence = patterns * np.log(toxic / clean) + (1 - patterns) * np.log((1 - toxic) / (1 - clean))
        logit = np.log(prior / (1 - prior)) + evidence @ weight
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def train_classifier(entries: list[list[int]], labels: np.ndarray, size: int,
                     steps: int = 400, rate: float = 0.5, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on entry presence: a weight per entry, the bias last."""
    rows = np.repeat(np.arange(len(entries)), [len(e) + 1 for e in entries])
    columns = np.fromiter((k for e in entries for k in (*e, size)), np.int64, len(rows))
    weights, moment, scale = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[columns], len(entries))
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        slope = np.bincount(columns, error[rows], size + 1) / max(1, len(entries)) + decay * weights
        moment = 0.9 * moment + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        weights -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-6) / np.sqrt(step)
    return weights


def score(docs: DataFrame, labels: DataFrame, scratch: Scratch, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "toxic") -> DataFrame:
    """The id and a `score` from 0 to 1 for every document row.

    `labels` holds the rows to learn from, of which LABELLED_ROWS are read; rows without a
    label are left out. A null or empty text gets the score of a text without any sign of
    toxicity. Without toxic or clean labels nothing can be learned and every score is the
    share of toxic labels, 0.5 without any. Repeated rows get equal scores.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    chosen = (
        labels.where(F.col(label_column).isin(0, 1))
        .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(LABELLED_ROWS)
    )
    # At most LABELLED_ROWS ids and labels are broadcast.
    learned_from = scratch.save(chosen, "labelled")
    labelled = texts.join(F.broadcast(learned_from), "id")
    lexicon, prior = learn_lexicon(labelled)
    if not lexicon:
        return docs.select(F.col(id_column), F.lit(float(prior)).alias("score"))

    found = scratch.save(find_entries(texts, lexicon), "entries")
    # At most 2**VOTERS rows, however many documents there are.
    label = F.coalesce("toxic", F.lit(-1))
    votes = (
        found.join(F.broadcast(learned_from), "id", "left").groupBy("votes")
        .agg(F.count(F.lit(1)).alias("all"), *(F.count_if(label == k).alias(f"known_{k}") for k in (0, 1)))
        .orderBy("votes").collect()
    )
    patterns = np.array([[r["votes"] >> k & 1 for k in range(VOTERS)] for r in votes], float).reshape(-1, VOTERS)
    posterior = dict(zip((r["votes"] for r in votes),
                         label_model(patterns, np.array([r["all"] for r in votes], float),
                                     np.array([[r["known_0"], r["known_1"]] for r in votes], float).reshape(-1, 2))))
    sample = found.orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS).select("entries", "votes").collect()
    weights = train_classifier([r["entries"] for r in sample],
                               np.array([posterior[r["votes"]] for r in sample]), len(lexicon))

    table = F.array(*(F.lit(float(w)) for w in weights[:-1]))
    total: Column = F.aggregate("entries", F.lit(float(weights[-1])), lambda s, k: s + F.get(table, k))
    return found.select(F.col("id").alias(id_column), (1 / (1 + F.exp(-total))).alias("score"))
