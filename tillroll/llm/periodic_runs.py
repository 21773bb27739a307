"""Runs of words that repeat with a fixed period, found and collapsed text by text.

A run is a stretch of words in which every word equals the one `period` words before, for
at least three periods and 24 words. The search goes through the words once for each size
of period. Every word, seen together with the words after it, looks up how many words back
it stood before. That distance is a diagonal of the text's comparison with itself: while
consecutive words name the same distance, the match on it grows, and as soon as one does
not, the match ends and is a run if it is long enough.

A word is seen with at least as many words as the period is long. Then the nearest earlier
occurrence is exactly one period back in a run, never a multiple or a chance repeat, so a
word has at most one open diagonal for each size, however often it occurs in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.llm.hashing import mix, text_blocks, word_hashes

MIN_WORDS = 24
MIN_PERIODS = 3

# Every run of MIN_WORDS words and MIN_PERIODS periods repeats this many words in a row.
FIRST_CONTEXT = 16

# Rows and bytes of text in one Arrow batch of results.
BATCH_ROWS = 5_000
BATCH_BYTES = 4 << 20


def _repeating_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts of a block repeat any FIRST_CONTEXT words; a few others may be among them."""
    hashes, bounds = word_hashes(data, offsets)
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    width, contexts = 1, hashes
    while width < FIRST_CONTEXT and len(contexts) > width:
        contexts = mix(contexts[:-width] * np.uint64(31) + contexts[width:])
        width *= 2
    if width < FIRST_CONTEXT:
        return np.zeros(0, np.int64)
    inside = texts[: len(contexts)] == texts[FIRST_CONTEXT - 1 :]
    owners = texts[: len(contexts)][inside]
    keys = contexts[inside] ^ mix(owners.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    return np.unique(owners[order[1:]][keys[order[1:]] == keys[order[:-1]]])


def _distances_back(contexts: np.ndarray) -> np.ndarray:
    """For each position how far back the same context stood last; 0 if it is new."""
    order = np.argsort(contexts, kind="stable")
    again = contexts[order[1:]] == contexts[order[:-1]]
    back = np.zeros(len(contexts), np.int64)
    back[order[1:][again]] = np.diff(order)[again]
    return back


def periodic_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in `words`, by start and period."""
    numbers: dict[bytes, int] = {}
    contexts = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    runs, width = [], 1
    while True:
        if width >= FIRST_CONTEXT:
            back = _distances_back(contexts)
            if not back.any():
                break
            shortest = 1 if width == FIRST_CONTEXT else width // 2 + 1
            places = np.flatnonzero((back >= shortest) & (back <= width))
            first = last = period = -1
            for place, distance in zip([*places.tolist(), -1], [*back[places].tolist(), -1]):
                if distance != period or place != last + 1:
                    length = last + width - first + period
                    if period > 0 and length >= max(MIN_WORDS, MIN_PERIODS * period):
                        runs.append((first - period, length, period))
                    first, period = place, distance
                last = place
        if len(contexts) <= width:
            break
        pairs = contexts[:-width] * (len(words) + 1) + contexts[width:]
        contexts = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """`words` without those that stand in a run after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    kept = np.cumsum(edges[:-1]) == 0
    return [word for word, keep in zip(words, kept.tolist()) if keep]


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's id, its `runs` (start, length, period) and its text without repeats.

    Words are separated by ASCII white space and compared exactly; runs come by start, then
    period. `collapsed` holds the first period of each run and all words outside runs, joined
    by single spaces. A null or empty text has no runs and an empty `collapsed`. Repeated
    rows and rows without an id are handled like any other, other columns are ignored, and an
    empty table gives no rows. Nothing is shuffled; a text is never split.
    """
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    run_type = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType),
        T.StructField("runs", T.ArrayType(run_type)),
        T.StructField("collapsed", T.StringType()),
    ])
    arrow_runs = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def results(batch: pa.RecordBatch) -> Iterator[tuple[list, str]]:
        for _, data, offsets in text_blocks(batch["text"]):
            block, repeating = data.tobytes(), set(_repeating_texts(data, offsets).tolist())
            for row in range(len(offsets) - 1):
                words, runs = block[offsets[row] : offsets[row + 1]].split(), []
                if row in repeating:
                    runs = periodic_runs(words)
                    words = without_repeats(words, runs) if runs else words
                yield [dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(words).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, runs, texts, size = 0, [], [], 0
            for number, (found, text) in enumerate(results(batch), 1):
                runs.append(found)
                texts.append(text)
                size += len(text)
                if size > BATCH_BYTES or len(runs) == BATCH_ROWS or number == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].slice(first, len(runs)), pa.array(runs, arrow_runs), pa.array(texts, pa.string())],
                        names=schema.names,
                    )
                    first, runs, texts, size = number, [], [], 0

    return source.mapInArrow(run, schema)
