"""Removing benchmark passages from documents with a suffix automaton of the test items.

All items of a block share one generalised suffix automaton over words. A document's
words stream through it, which tracks the longest item passage that ends at each word.
Where that length reaches the window, the words are hit. Words are runs of letters and
digits, with A-Z read as a-z, so punctuation and case do not hide a passage.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.storage import Scratch
from tillroll.llm.workers import releasing

# Words that one automaton may hold, which bounds what is broadcast and kept in memory;
# more items make more blocks, each matched in its own pass over the documents.
BLOCK_WORDS = 200_000

_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    return _WORDS.findall(text.encode("utf-8").lower()) if text else []


class ItemAutomaton:
    """Finds passages of `window` words, or whole shorter items, in streams of words."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window = window
        self.word_ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.window_items: dict[int, set[str]] = defaultdict(set)
        self.short_items: dict[int, list[tuple[int, str]]] = defaultdict(list)
        number = self.word_ids.setdefault
        numbered = []
        for item, text in items:
            words = [number(w, len(self.word_ids)) for w in words_of(text)]
            if words:
                numbered.append((item, words))
                state = 0
                for word in words:
                    state = self._extend(state, word)
        for item, words in numbered:
            state, short = 0, min(window, len(words))
            for count, word in enumerate(words, 1):
                state = self.next[state][word]
                if count >= short:
                    holder = self._holding(state, short)
                    if short == window:
                        self.window_items[holder].add(item)
                    else:
                        self.short_items[holder].append((short, item))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            if above := self.short_items.get(self.link[state]):
                self.short_items[state] = [*above, *self.short_items.get(state, ())]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for the passage of `state` followed by `word`, which exists."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        added = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = added
            last = self.link[last]
        if last >= 0:
            self.link[added] = self._split(last, word)
        return added

    def _holding(self, state: int, length: int) -> int:
        """The state of the last `length` words of a passage that ends in `state`."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit word ranges (start, end), merged where they touch, and the items found."""
        following, link, length, window = self.next, self.link, self.length, self.window
        shorts, spans, found = self.short_items, [], set()
        state = matched = 0
        for at, word in enumerate(map(self.word_ids.get, words), 1):
            if word is None:
                state = matched = 0
                continue
            while word not in following[state] and state:
                state = link[state]
                matched = length[state]
            if word not in following[state]:
                continue
            state = following[state][word]
            matched += 1
            hit = 0
            if matched >= window:
                hit = window
                found |= self.window_items[self._holding(state, window)]
            if state in shorts:
                for size, item in shorts[state]:
                    if size <= matched:
                        hit = max(hit, size)
                        found.add(item)
            if hit:
                start = at - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
        return spans, found


def item_blocks(items: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[str, str]]]:
    """The items in lists of at most BLOCK_WORDS words (a longer item is alone)."""
    block, size = [], 0
    rows = items.select(F.col(id_column).cast("string"), F.col(text_column)).dropna()
    for item, text in rows.toLocalIterator():
        count = len(words_of(text))
        if block and size + count > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += count
    yield block


_MATCHES = [
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, those that touch or overlap made one."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def match_items(docs: DataFrame, items: DataFrame, window: int = 10, id_column: str = "doc_id",
                text_column: str = "text", item_id_column: str = "item_id",
                item_text_column: str = "text") -> DataFrame:
    """Find item passages in every document, whatever the number of items.

    Returns a row per document row: its id, its text, `n_words`, `spans` (hit word ranges
    [start, end)) and `items` (ids of the items found). A passage is `window` consecutive
    words of an item, or a whole shorter item. Null and empty texts have no words; items
    without an id or words are never found; without items nothing is hit. Items that
    share an id count as one. Other columns are ignored.
    """
    spark = docs.sparkSession
    kinds = [T.StructField("id", docs.schema[id_column].dataType), T.StructField("text", T.StringType())]
    current = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    scratch, previous = None, None
    for number, block in enumerate(item_blocks(items, item_id_column, item_text_column)):
        if number:  # one automaton in memory at a time
            scratch = scratch or Scratch(spark, "benchmark-matches")
            current = scratch.save(current, f"block-{number}")
            if previous:
                scratch.drop(previous)
            previous = f"block-{number}"
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = ItemAutomaton(shared.value, window)
            for batch in batches:
                known = "spans" in batch.schema.names
                counts, spans, found = [], [], []
                for row, text in enumerate(batch["text"]):
                    words = words_of(text.as_py())
                    hit, hit_items = automaton.match(words)
                    if known:
                        hit = merged([*hit, *map(tuple, batch["spans"][row].as_py())])
                        hit_items |= set(batch["items"][row].as_py())
                    counts.append(len(words))
                    spans.append(hit)
                    found.append(sorted(hit_items))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["text"], pa.array(counts, pa.int64()),
                     pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(found, pa.list_(pa.string()))],
                    names=["id", "text", "n_words", "spans", "items"],
                )

        current = current.mapInArrow(releasing(run), T.StructType(kinds + _MATCHES))
    return current.withColumnsRenamed({"id": id_column, "text": text_column})


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """`text` without the words of the given ranges and what stands between them."""
    data = text.encode("utf-8")
    places = [m.span() for m in _WORDS.finditer(data.lower())]
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8")


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut item passages out of documents; drop those that are mostly such passages.

    A document goes when more than `max_coverage` of its words are hit, else only the hit
    words go. Columns are those of `docs`; texts without a hit, null ones included, stay
    as they are. An empty table stays empty.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    wrapped = docs.select(row.alias("id"), F.col(text_column).alias("text"))
    matches = match_items(wrapped, items, window, "id", "text")
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])

    @F.pandas_udf(T.StringType())
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_words(t, s) if len(s) else t for t, s in zip(texts, spans)], dtype=object)

    kept = matches.where(covered <= F.lit(max_coverage) * F.col("n_words"))
    return kept.select(
        *(cut("text", "spans").alias(c) if c == text_column else F.col("id")[c].alias(c) for c in docs.columns)
    )
